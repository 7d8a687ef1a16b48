"""Collection feeds, reports, forecasts and service monitoring for library consortia, on Apache Spark."""

import sys

from pyspark import cloudpickle

from shelfspark.functions.dates import Period
from shelfspark.operators.scope import Scope, org_scope
from shelfspark.session import build_session
from shelfspark.sources.catalog import Catalog, read_catalog

__all__ = ["Catalog", "Period", "Scope", "build_session", "org_scope", "read_catalog"]

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

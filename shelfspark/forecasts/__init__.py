"""Demand, wait time and late return forecasts, trained on data before a cut-off date and evaluated on data after it."""

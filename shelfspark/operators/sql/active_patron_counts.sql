-- Active, undeleted patrons per home library.
SELECT home_ou, count(*) AS user_count FROM patrons WHERE active AND NOT deleted GROUP BY ALL

"""All DuckDB reference queries by job name."""

from spamsift.plans import bronze_sql, feature_sql, landing_sql, run_sql, scoring_sql, text_sql

REFERENCE_SQL: dict[str, str] = {**bronze_sql.SQL, **text_sql.SQL, **feature_sql.SQL, **run_sql.SQL,
                                 **landing_sql.SQL, **scoring_sql.SQL}

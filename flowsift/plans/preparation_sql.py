"""DuckDB SQL equivalent of the :mod:`preparation` job."""

from flowsift.plans.cleaning_sql import CLEANED_FLOWS

PREPARED_CLASS_SIZES = f"""
    WITH split AS (
        SELECT attack, count(*) AS n_clean, round(n_clean / 5)::BIGINT AS n_test,
               if(n_clean < 2, NULL, n_clean - n_test) AS n_train
        FROM ({CLEANED_FLOWS}) GROUP BY attack),
    sized AS (SELECT *, max(n_train) OVER () AS largest, largest >= 3 * min(n_train) OVER () AS is_uneven FROM split)
    SELECT attack, n_clean, n_test, if(n_train >= if(is_uneven, 10, 0), n_train, 0) AS n_train_real,
           if(is_uneven AND n_train >= 10, largest - n_train, 0) AS n_synthetic
    FROM sized"""

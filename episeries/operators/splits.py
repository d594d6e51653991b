"""Split samples into training, validation and test sets.

A split is a column expression over the output of ``with_position``. It labels the sample whose targets
start at each row and is null where no sample starts, so splits can be assigned without building windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

TEST_SAMPLES = 52
SEED = 42


def holdout_split(lookback: int, test_samples: int = TEST_SAMPLES) -> Column:
    """Hold out each place's last year for testing. Train on the first 80% of the rest, rounded down."""
    sample_index = f"position - {lookback}"
    num_non_test = f"(length - {lookback + test_samples})"
    return expr(
        f"case when {sample_index} < 1 then null when {sample_index} > {num_non_test} then '{TEST}' "
        f"when {sample_index} <= {_four_fifths(num_non_test)} then '{TRAIN}' else '{VALIDATION}' end"
    )


def tail_split(lookback: int, horizon: int = 1) -> Column:
    """Assign the last 20% of each place's samples, rounded up, to validation and the rest to training."""
    sample_index = f"position - {lookback}"
    num_samples = f"(length - {lookback + horizon - 1})"
    return expr(
        f"case when {sample_index} not between 1 and {num_samples} then null "
        f"when {sample_index} <= {_four_fifths(num_samples)} then '{TRAIN}' else '{VALIDATION}' end"
    )


def tail_training_weight(lookback: int) -> Column:
    """Count the one-week-ahead training samples of ``tail_split`` whose input window contains each row."""
    last_sample = f"least(position, {_four_fifths(f'(length - {lookback})')})"
    return expr(f"int(greatest({last_sample} - greatest(position - {lookback}, 0), 0))")


def random_split(key: str, lookback: int, seed: int = SEED) -> Column:
    """Split 80/10/10 into training, validation and test by a hash of place and date, independent of row order.

    Adjacent windows overlap, so this leaks data and makes the held-out error optimistic, unlike a time-based split.
    """
    return expr(
        f"if(position <= {lookback}, null, case pmod(xxhash64({seed}, {key}, date), 10) "
        f"when 8 then '{VALIDATION}' when 9 then '{TEST}' else '{TRAIN}' end)"
    )


def select_training_rows(
    series_df: DataFrame, key: str, split: Column, horizon: int = 1
) -> DataFrame:
    """Return rows up to each place's last training target, for leak-free scaler fitting under a time-based split."""
    last_start = F.max(when(split == TRAIN, col("position"))).over(
        Window.partitionBy(key)
    )
    return (
        series_df.withColumn("_last_start", last_start)
        .filter(f"position < _last_start + {horizon}")
        .drop("_last_start")
    )


def _four_fifths(count_sql: str) -> str:
    return f"{count_sql} * 4 div 5"

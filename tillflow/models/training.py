"""Shared training utilities: time-based train/test split, recency weighting and model persistence."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, percentile

from tillflow.storage import Location

# By default, models are trained on records that arrived before this time and evaluated on the rest.
TRAINING_CUTOFF = datetime(2026, 3, 13, tzinfo=UTC)

# Categorical values are hashed into this many features, so unseen and null values need no vocabulary.
NUM_HASHED_FEATURES = 1024

HALF_LIFE_DAYS = 28.0
# Weighted medians require integer frequencies. Weights decay from about this value to a minimum of 1.
MAX_RECENCY_WEIGHT = 1_000_000


def recency_weighted_median(
    value: Column, age_days: Column, half_life_days: float
) -> Column:
    """Return an aggregate expression for the weighted median, with weights that decay exponentially with age.

    Ages are rounded down to whole weeks so that all days of the week are weighted equally.
    """
    half_lives = floor(age_days / 7) * 7 / half_life_days
    return percentile(
        value, 0.5, 1 + floor(MAX_RECENCY_WEIGHT * F.pow(lit(0.5), half_lives))
    )


def arrived_before(cutoff: datetime) -> Column:
    return col("broker_time") < cutoff


def save_model(model: PipelineModel, folder: Location) -> None:
    """Save the model as the next version in ``folder``. Jobs using an older version are unaffected."""
    version = max(folder.numbers("version"), default=-1) + 1
    (folder / f"version={version}").create_once(model.save)


def load_model(folder: Location) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    return PipelineModel.load(
        (folder / f"version={folder.numbers('version')[-1]}").path
    )

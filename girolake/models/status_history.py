"""Status history (SCD Type 2) of each payout attempt. The source only exposes the latest state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from girolake.functions import columns
from girolake.models.attributes import payout_status_group
from girolake.operators.versions import latest
from girolake.operators.windows import (
    WindowFrame,
    Running,
    with_running_aggregates_by_key,
)

STATE_KEY = ("disbursement_id", "valid_from")
STATE_RECENCY = ("created_at",)


def get_timestamped_versions(disbursements: DataFrame) -> DataFrame:
    """Return raw rows with an ``updated_at``, renaming the id and timestamp to ``STATE_KEY``."""
    return disbursements.filter("updated_at IS NOT NULL").withColumnsRenamed(
        {
            "id": "disbursement_id",
            "updated_at": "valid_from",
            "disbursement_provider": "provider",
        }
    )


def deduplicate_states(versions: DataFrame) -> DataFrame:
    """Keep one version per attempt and ``valid_from``, and normalize its status as in staging."""
    return with_normalized_status(latest(versions, STATE_KEY, STATE_RECENCY))


def with_normalized_status(versions: DataFrame) -> DataFrame:
    """Upper-case the status and add its group."""
    return versions.select(
        *columns(
            "* EXCEPT (status)",
            status="upper(status)",
            status_group=payout_status_group("upper(status)"),
        )
    )


def with_valid_to(states: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``valid_to``: the start of the attempt's next state, or null for its current state."""
    return with_reverse_running_aggregates(
        states, {"valid_to": Running("min", "valid_from", WindowFrame.BEFORE)}, sized_by
    )


def with_reverse_running_aggregates(
    states: DataFrame,
    aggregates: Mapping[str, Running],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each attempt's states, ordered from newest to oldest."""
    valid_from_desc = "-unix_micros(valid_from)"
    return with_running_aggregates_by_key(
        states, "disbursement_id", [valid_from_desc], aggregates, sized_by
    )

"""Size cohort labels, and lookups between labels, positions and display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpanel.functions.numbers import as_column

# Series ids and chart display names for the equal-weighted and value-weighted size quartiles, smallest first.
EW_LABELS = ("Q1_small_ew", "Q2_ew", "Q3_ew", "Q4_large_ew")
VW_LABELS = ("Q1_small_vw", "Q2_vw", "Q3_vw", "Q4_large_vw")
DISPLAY_NAMES = ("Q1 (Smallest Banks)", "Q2", "Q3", "Q4 (Largest Banks)")

SCHEME_LABELS = {"ew": EW_LABELS, "vw": VW_LABELS}


def bucket_label(bucket: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based bucket number."""
    return F.element_at(F.lit(list(labels)), as_column(bucket))


def map_labels(label: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up labels in ``mapping``; unknown labels become null."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, as_column(label))


def label_position(label: Column | str, labels: Sequence[str]) -> Column:
    """Return the 0-based index of a label in ``labels``. An unknown or null label fails the job."""
    label = as_column(label)
    position = F.array_position(F.lit(list(labels)), label)
    return F.when(position > 0, position - 1).otherwise(
        F.raise_error(F.format_string("unknown label: %s", label))
    )

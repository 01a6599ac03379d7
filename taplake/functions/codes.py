"""Dictionary encoding against a fixed list of labels, where a label's code is its index."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_label(label_column: str, labels: Sequence[str]) -> Column:
    """Encode a label as its index in ``labels``. Null and unknown labels become null."""
    position = F.array_position(F.lit(list(labels)), F.col(label_column))
    return (F.nullifzero(position) - 1).cast("int")


def decode_label(code_column: str, labels: Sequence[str]) -> Column:
    """Look up the label for a code. Null and unknown codes become null."""
    return F.get(F.lit(list(labels)), F.col(code_column))


def known_or_null(label_column: str, labels: Sequence[str]) -> Column:
    """Replace unknown labels with null, equivalent to an encode/decode round trip."""
    return F.when(F.col(label_column).isin(*labels), F.col(label_column))

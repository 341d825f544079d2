"""Scan every paragraph of a corpus for licence notices, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    coalesce,
    get,
    length,
    lit,
    size,
    split,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.columnar import (
    Lines,
    to_binary_array,
    byte_to_char_offsets,
    map_texts,
)
from tillhouse.llm.license_model import SIMILARITY_THRESHOLD, LicenseModel
from tillhouse.llm.license_templates import FAMILIES, TERMS, LicenseFamily
from tillhouse.llm.rows import bounded_sample

BACKGROUND_DOCUMENTS = 500

_MAX_BACKGROUND_LINE_LENGTH = 2_000
_MAX_WRAPPED_LINE_LENGTH = 100
_FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, family: string, terms: string,"
    " probability: double, similarity: double, confirmed: boolean>>"
)


def train_license_model(
    docs: DataFrame,
    families: Sequence[LicenseFamily] = FAMILIES,
    background_documents: int = BACKGROUND_DOCUMENTS,
) -> LicenseModel:
    """Train the classifier to distinguish the families' notices from the corpus's background text.

    The background is one line from each of at most ``background_documents`` sampled documents.
    """
    sample = bounded_sample(
        docs.select("doc_id", "text"), xxhash64("doc_id", "text"), background_documents
    )
    lines = F.filter(
        split("text", "\n"),
        lambda line: length(line).between(1, _MAX_BACKGROUND_LINE_LENGTH),
    )
    middle_line = get(lines, (size(lines) / 2).cast("int"))
    return LicenseModel(
        families,
        sorted(line for (line,) in sample.select(middle_line).collect() if line),
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, confirmed ``licenses``, their strictest ``terms`` and all ``findings`` for each row.

    A finding holds a paragraph's zero-based character range, its predicted family, that family's
    probability and the similarity to its closest template. Unconfirmed findings are included for
    review but do not affect ``licenses`` or ``terms``. Texts without a confirmed notice, including
    null and empty ones, have no licences and ``unknown`` terms.
    """
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        offsets = _paragraph_offsets(lines)
        text_offsets = lines.offsets[lines.first]
        text_indices = np.searchsorted(text_offsets, offsets[:-1], "right") - 1
        byte_offsets = np.stack([text_offsets[text_indices], offsets[:-1], offsets[1:]])
        text_start, start, end = byte_to_char_offsets(lines.data, byte_offsets)
        findings = [[] for _ in range(len(texts))]
        for index, family, probability, similarity in model.predict(
            to_binary_array(lines.data, offsets)
        ):
            span = start[index] - text_start[index], end[index] - text_start[index] - 1
            confirmed = similarity >= SIMILARITY_THRESHOLD
            findings[text_indices[index]].append(
                (*span, family.name, family.terms, probability, similarity, confirmed)
            )
        return pa.array(findings, findings_type)

    scanned = docs.select(
        "doc_id", map_texts(scan_batch, "text", _FINDINGS_SCHEMA).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    strictest_terms = try_element_at(
        array_intersect(lit(list(TERMS)), confirmed["terms"]), lit(-1)
    )
    return scanned.select(
        "doc_id",
        array_sort(array_distinct(confirmed["family"])).alias("licenses"),
        coalesce(strictest_terms, lit("unknown")).alias("terms"),
        "findings",
    )


def _paragraph_offsets(lines: Lines) -> np.ndarray:
    """Return paragraph byte offsets. Each line ends a paragraph unless it looks hard-wrapped (short, mid-sentence)."""
    ends = lines.offsets[1:] - 1
    ends = ends - (lines.data[ends - 1] == ord("\r"))
    lengths = ends - lines.offsets[:-1]
    is_wrapped = (
        (lengths > 0)
        & (lengths <= _MAX_WRAPPED_LINE_LENGTH)
        & ~np.isin(lines.data[ends - 1], list(b".!?"))
    )
    is_wrapped[lines.first[1:] - 1] = False
    return lines.offsets[np.append(True, ~is_wrapped)]

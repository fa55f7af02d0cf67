"""Words of letters, and how often they occur in groups of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ctrkit.llm.batches import schema_of

#: A-Z in lower case; every other byte of ASCII but a-z is a blank. Other alphabets stay as they are.
_LETTERS = bytes(b | 0x20 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Different terms that a task holds before it hands on what it has counted.
HELD_TERMS = 200_000


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, with A-Z in lower case, and of characters beyond ASCII."""
    return (text or b"").translate(_LETTERS).split()


def term_counts(docs: DataFrame, by: Sequence[str], text: str = "text") -> DataFrame:
    """`term`, its occurrences `n` and the texts `docs` that have it, for each group `by` (string columns) and term.

    The counts are partial: one group and term can have several rows, at most one for each time that a task hands on what it holds.
    Every group also has a row with an empty term, so groups without any term are seen too. A null text has no terms.
    """
    schema = ", ".join([*(f"`{b}` string" for b in by), "term string, n bigint, docs bigint"])
    arrow = to_arrow_schema(schema_of(schema))

    def rows(held: dict[tuple, tuple[Counter, Counter]]) -> pa.RecordBatch:
        made = [(*group, term, n, docs_with[term]) for group, (counts, docs_with) in held.items()
                for term, n in [(b"", 0), *counts.items()]]
        columns = list(zip(*made))
        return pa.RecordBatch.from_arrays([pa.array(c, type=pa.binary()).cast(f.type) if f.name == "term" else pa.array(c, type=f.type)
                                           for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches):
        held: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            *groups, texts = batch.columns
            for i, group in enumerate(zip(*[g.to_pylist() for g in groups]) if groups else [()] * len(texts)):
                found = terms_of(texts[i].as_py())
                counts, docs_with = held.setdefault(group, (Counter(), Counter()))
                counts.update(found)
                docs_with.update(set(found))
            if sum(len(c) for c, _ in held.values()) > HELD_TERMS:
                yield rows(held)
                held = {}
        if held:
            yield rows(held)

    return docs.select(*by, F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)

"""Language of documents by Bayesian fusion of several kinds of evidence.

For each language the posterior combines

- the likelihood of the text under character trigram statistics,
- how often texts of the language carry the document's declared (markup) language, and
- a prior for the document's host, smoothed towards its address suffix and that
  towards the whole corpus.

The last two are estimated over all documents by grouped sums of the text-only
posteriors, so a declaration or host counts only as far as it proves reliable.

The trigram statistics of every declared language, however rare, are fitted on a random sample of
about ``training_rows`` of its rows, or on all if it has fewer. One more class, ``und``, stands for text
that no language explains, such as encoded data; it gives every trigram the same probability, and as text in
a language is far more common, it starts with a small prior.

A document is accepted when its most likely class is a language with a posterior of at
least ``threshold``. An empty or null text is never accepted. Without any declared language
in the corpus nothing is known and every document is ``und``. Repeated rows are
judged alike and all returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.llm.tables import utf8, without
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

TRAINING_ROWS = 5000
LANGUAGES_AT_ONCE = 64
SLOT_BITS = 16
UNKNOWN = "und"
UNKNOWN_PRIOR = math.log(1e-4)
CELLS_AT_ONCE = 1 << 23
# Priors and declarations move the log-scores of a document by less than 110 in a corpus of up to 10^12 documents,
# so a language this far behind the likeliest one changes no result by as much as a rounding error.
HOPELESS = 200.0
# Codes and names under which one language is declared, the two-letter code first.
LANGUAGE_NAMES = """ar ara arabic
bg bul bulgarian
bn ben bengali
ca cat catalan
cs ces cze czech
da dan danish
de deu ger german deutsch
el ell gre greek
en eng english
es spa spanish español
et est estonian
fa fas per persian
fi fin finnish
fr fra fre french français
he heb hebrew
hi hin hindi
hr hrv croatian
hu hun hungarian
id ind indonesian
it ita italian italiano
ja jpn japanese
ko kor korean
lt lit lithuanian
lv lav latvian
ms msa may malay
nl nld dut dutch
no nor norwegian
pl pol polish
pt por portuguese
ro ron rum romanian
ru rus russian
sk slk slo slovak
sl slv slovenian
sr srp serbian
sv swe swedish
sw swa swahili
ta tam tamil
th tha thai
tr tur turkish
uk ukr ukrainian
ur urd urdu
vi vie vietnamese
zh zho chi chinese"""
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _slots(text: bytes) -> np.ndarray:
    """The table slot of every trigram of a lower-cased text, taken as bytes.

    Only letters tell languages apart; numbers, addresses and punctuation count as one space.
    """
    letters = b" ".join(text.translate(LETTERS_ONLY).split())
    if len(letters) < 3:
        return np.empty(0, np.uint32)
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    return ((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


class Profile(NamedTuple):
    """Log-probabilities of the trigram slots of one language."""

    language: str
    slots: np.ndarray  # those seen in its texts
    logs: np.ndarray
    unseen: float  # of each other slot


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seen slots of each language and their counts, from rows sorted by language."""
    rows = (row for batch in batches for row in zip(batch["language"].to_pylist(), batch["text"].to_pylist()))
    for language, own in groupby(rows, key=lambda row: row[0]):
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for _, text in own:
            counts += np.bincount(_slots(text), minlength=1 << SLOT_BITS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": [language], "slots": [seen.tobytes()], "counts": [counts[seen].tobytes()]})


def train_trigrams(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Profile]:
    """A profile of every language in columns ``language`` and ``text``, from about ``training_rows`` rows of each."""
    rows = {r.language: r.n for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not rows:
        return []
    sample = labelled.sampleBy("language", {x: min(1.0, training_rows / n) for x, n in rows.items()}, seed=7)
    counted = sample.repartition(8 + len(rows) // 8).sortWithinPartitions("language").mapInArrow(
        _count_trigrams, "language string, slots binary, counts binary"
    )
    totals = {x: (np.empty(0, np.int64), np.empty(0)) for x in sorted(rows)}
    for r in counted.toLocalIterator():
        slots, counts = totals[r.language]
        both = np.bincount(
            np.concatenate([slots, np.frombuffer(r.slots, np.int64)]), np.concatenate([counts, np.frombuffer(r.counts, np.int64)])
        )
        seen = np.flatnonzero(both)
        totals[r.language] = seen, both[seen]
    profiles = []
    for language, (slots, counts) in totals.items():
        size = math.log(counts.sum() + 0.5 * (1 << SLOT_BITS))
        profiles.append(Profile(
            language, slots.astype(np.uint16), (np.log(counts + 0.5) - size).astype(np.float32), math.log(0.5) - size
        ))
    return profiles


def _table(profiles: list[tuple[str, np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Log-probabilities as slots x languages."""
    table = np.tile(np.array([unseen for *_, unseen in profiles], np.float32), (1 << SLOT_BITS, 1))
    for i, (_, slots, logs, _) in enumerate(profiles):
        table[slots, i] = logs
    return table


def _primary(tag: Column) -> Column:
    """``en`` for ``en-US``, `` EN_gb``, ``eng`` or ``English``; empty for null and for words that are no language code."""
    word = F.regexp_extract(F.lower(F.trim(tag)), "^[\\p{L}]+", 0)
    names = [F.lit(x) for line in LANGUAGE_NAMES.split("\n") for name in line.split() for x in (name, line.split()[0])]
    code = F.when(F.length(word) <= 3, word)
    return F.coalesce(F.try_element_at(F.create_map(*names), word), code, F.lit(""))


def identify_languages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", declared_column: str | None = "lang",
    host_column: str | None = "source", suffix_column: str | None = None, threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per document: its id, ``declared``, ``language``, ``confidence`` and ``accepted``.

    Evidence columns may be missing (None); null values count as their own, uninformative value.
    """
    def evidence(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    declared = _primary(F.col(declared_column)) if declared_column else F.lit("")
    rows = documents.select(
        F.col(id_column).alias("id"), declared.alias("declared"), evidence(host_column).alias("host"),
        evidence(suffix_column).alias("suffix"), utf8(F.lower(text_column)).alias("text"),
    )
    labelled = rows.where("declared != ''").select(F.col("declared").alias("language"), "text")
    unknown = Profile(UNKNOWN, np.empty(0, np.uint16), np.empty(0, np.float32), -SLOT_BITS * math.log(2))
    profiles = [*train_trigrams(labelled, training_rows), unknown]
    classes = [p.language for p in profiles]
    shared = documents.sparkSession.sparkContext.broadcast([tuple(p) for p in profiles])  # plain values: workers need no package

    def likelihoods(texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), len(classes)))
        for first in range(0, len(classes), LANGUAGES_AT_ONCE):
            table = _table(shared.value[first : first + LANGUAGES_AT_ONCE])
            step = CELLS_AT_ONCE // table.shape[1]
            for row, text in enumerate(texts):
                slots = _slots(text.as_py())
                for at in range(0, len(slots), step):
                    # Each byte is in three trigrams but is one piece of evidence.
                    found[row, first : first + table.shape[1]] += table[slots[at : at + step]].sum(axis=0, dtype=np.float64) / 3
        found[:, -1] += UNKNOWN_PRIOR
        return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_at_once = max(1, CELLS_AT_ONCE // len(classes))
        for whole in batches:
            for batch in (whole.slice(at, rows_at_once) for at in range(0, whole.num_rows, rows_at_once)):
                likelihood = likelihoods(batch["text"])
                likelihood -= likelihood.max(axis=1, keepdims=True)
                row, near = np.nonzero(likelihood > -HOPELESS)
                log_share = likelihood - np.log(np.exp(likelihood).sum(axis=1, keepdims=True))
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                columns = [batch[c] for c in ("id", "declared", "host", "suffix")]
                columns.append(pa.array([len(t.as_py()) > 0 for t in batch["text"]], pa.bool_()))
                columns.append(pa.ListArray.from_arrays(
                    ends, pa.StructArray.from_arrays([near.astype(np.int32), log_share[row, near]], ["class", "log_share"])
                ))
                yield pa.RecordBatch.from_arrays(columns, ["id", "declared", "host", "suffix", "filled", "near"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = materialized(
        rows.mapInArrow(score, f"id {id_type}, declared string, host string, suffix string, filled boolean, "
                               "near array<struct<class:int,log_share:double>>"),
        "language",
    )
    sums = materialized(
        scored.where("filled").select("host", "suffix", "declared", F.inline("near"))
        .groupBy("host", "suffix", "declared", "class").agg(F.sum(F.exp("log_share")).alias("n")),
        "language",
    )
    total = [0.0] * len(classes)
    for r in sums.groupBy("class").agg(F.sum("n").alias("n")).collect():
        total[r["class"]] = r.n
    corpus = F.lit([(x + 1) / (sum(total) + len(classes)) for x in total])

    def counts(name: str, *keys: str) -> DataFrame:
        """For each value of the keys, its number of documents by class in ``name`` and their sum in ``name``_size."""
        by_class = F.map_from_entries(F.collect_list(F.struct("class", "n")))
        grouped = sums.groupBy(*keys, "class").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
            by_class.alias("by_class"), F.sum("n").alias(f"{name}_size")
        )
        every = F.sequence(F.lit(0), F.lit(len(classes) - 1))
        filled = F.transform(every, lambda i: F.coalesce(F.try_element_at("by_class", i), F.lit(0.0)))
        return grouped.select(*keys, filled.alias(name), f"{name}_size")

    def smoothed(name: str, i: Column, parent: Column) -> Column:
        own, size = F.coalesce(F.col(name)[i], F.lit(0.0)), F.coalesce(F.col(f"{name}_size"), F.lit(0.0))
        return (own + 10.0 * parent) / (size + 10.0)

    def evidence_sum(near: Column) -> Column:
        i = near["class"]
        prior = smoothed("by_host", i, smoothed("by_suffix", i, corpus[i]))
        tag = F.log((F.col("by_tag")[i] + 0.5) / (F.lit(total)[i] + 1.0))
        return near["log_share"] + F.log(prior) + F.coalesce(tag, F.lit(0.0))

    joined = (
        scored.join(counts("by_host", "host", "suffix"), ["host", "suffix"], "left")
        .join(counts("by_suffix", "suffix"), "suffix", "left").join(counts("by_tag", "declared"), "declared", "left")
    )
    names = F.lit(classes)
    fused = joined.select("id", "declared", "filled", F.transform(
        "near", lambda near: F.struct(evidence_sum(near).alias("score"), names[near["class"]].alias("language"))
    ).alias("scores")).withColumn("best", F.array_max("scores"))
    confidence = 1 / F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - F.col("best.score")))
    known = F.col("filled") & (F.col("best.language") != UNKNOWN)
    return fused.select(
        F.col("id").alias(id_column), F.nullif("declared", F.lit("")).alias("declared"),
        F.col("best.language").alias("language"), confidence.alias("confidence"),
        (known & (confidence >= threshold)).alias("accepted"),
    )


def drop_unidentified(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents, all columns, with an accepted language. Rows that share an id stay if any of them is accepted."""
    judged = identify_languages(documents, id_column, **options)
    rejected = judged.groupBy(id_column).agg(F.max("accepted").alias("stays")).where("not stays").select(id_column)
    return without(documents, rejected, id_column)

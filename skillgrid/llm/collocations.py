"""Find word sequences that occur together more often than their parts suggest, by merging stripes of counts.

Each word keys a stripe: a counter of what follows it. The entry of the empty
text is the word's own total, an entry of one word counts the next word, and one
of two words the next two. Tasks build stripes over all their documents, and
stripes of one word are merged entry by entry. The merged stripes hold
everything that scoring needs: phrases, the totals of their parts, and the
largest count among longer phrases around them.

Frequent words have stripes of many entries. They are dealt over several
merging tasks by the next word, in as many parts as a sample of the documents
suggests; the sample only spreads the work, the counts are exact.

A null text is an empty one and a null language is ``und``. Repeated rows count
each time, phrases of equal rank are ordered by their text, and an empty table
gives no phrases.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

BREAKS = b".,;:!?\n\x0b\x0c\r"  # a phrase never crosses these characters
SAMPLE_ROWS = 5000  # documents read to spread the stripes of frequent words
SHARE = 1e-4  # a part of a stripe holds about this share of all words
BUFFER_BYTES = 4_000_000  # text whose stripes a task builds at once; its memory is about 50 times as much
RANKING_PARTS = 256

_UPPER = bytes(range(65, 91))
_FOLD = bytes.maketrans(_UPPER + b"\t" + BREAKS, _UPPER.lower() + b" " + b"." * len(BREAKS))

# Followers are lines of what follows, then a tab and how often unless that is once: neither occurs in a word.
STRIPES = "lang string, word string, part int, followers string"


def words_and_breaks(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, with ``.`` wherever a phrase must end."""
    return text.translate(_FOLD).replace(b".", b" . ").split()


def _texts(documents: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    )


def stripe_parts(texts: DataFrame, sample_rows: int = SAMPLE_ROWS, share: float = SHARE) -> dict[bytes, int]:
    """For each frequent word, over how many parts its stripe is dealt; at most ``1 / share`` words."""
    rows = texts.count()
    if not rows:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(w for text in batch["text"] for w in words_and_breaks(text.as_py()))
            total, least = words.total(), words.total() * share / 2
            common = [(w, n) for w, n in words.items() if n >= least] + [(b"", total)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*common), (pa.binary(), pa.int64()))], ["word", "n"])

    sample = texts.select("text").sample(min(1.0, sample_rows / rows), seed=1)
    counts = sample.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    (whole, *frequent) = counts.orderBy(F.desc("n"), F.length("word")).limit(int(1 / share) + 1).collect()
    return {bytes(r.word): int(r.n / whole.n / share) + 1 for r in frequent if r.n > share * whole.n}


def _stripes_of(texts: list[pa.Array], longest: int, parts: dict[bytes, int]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Words, parts and follower counts of one buffer of texts, each given as its words and breaks."""
    edge = pa.array([b"."] * longest, pa.binary())
    coded = pa.concat_arrays([edge, *texts, edge]).dictionary_encode()
    ids, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    size = len(vocabulary)
    at = np.flatnonzero(ids)  # 0 stands for a break
    single, totals = np.unique(ids[at], return_counts=True)
    # Entries of words, their totals first; the empty word's total is the number of all words.
    word, number = [np.append(0, single)], [np.append(len(at), totals)]
    following, texts = [np.zeros(len(single) + 1, dtype=np.int64)], [pa.repeat(pa.scalar(b"", pa.binary()), len(single) + 1)]
    known = ids[at]  # the phrase that starts at each place, as a number
    for step in range(1, longest):
        more = ids[at + step] > 0
        at, known = at[more], known[more]
        codes, known, counts = np.unique(known * size + ids[at + step], return_inverse=True, return_counts=True)
        last = vocabulary.take(pa.array(codes % size))
        if step == 1:
            heads, nexts, joined = codes // size, codes % size, last
        else:
            before = codes // size
            heads, nexts = heads[before], nexts[before]
            joined = pc.binary_join_element_wise(joined.take(pa.array(before)), last, b" ")
        word.append(heads)
        following.append(nexts)
        number.append(counts)
        texts.append(joined)
    head, following, number = np.concatenate(word), np.concatenate(following), np.concatenate(number)
    part = np.zeros(len(head), dtype=np.int64)
    split = np.array([parts.get(w, 1) for w in vocabulary.to_pylist()])
    if split.max() > 1:
        spread = np.array([zlib.crc32(w) for w in vocabulary.to_pylist()])
        part = np.where(following > 0, spread[following] % split[head], 0)
    key = head * int(split.max()) + part
    order = np.argsort(key * size + following, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    entries, repeats = pa.chunked_array(texts).take(pa.array(order)).combine_chunks(), number[order]
    more = pc.binary_join_element_wise(entries, pa.array(repeats).cast(pa.string()).cast(pa.binary()), b"\t")
    entries = pc.if_else(pa.array(repeats != 1), more, entries)
    followers = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)).astype(np.int32)), entries), b"\n")
    heads = head[order][starts]
    words = pc.if_else(pa.array(heads == 0), pa.scalar(b"", pa.binary()), vocabulary.take(pa.array(heads)))
    return words.cast(pa.string()), pa.array(part[order][starts].astype(np.int32)), followers.cast(pa.string())


def count_phrases(
    documents: DataFrame, longest: int = 3, least: int = 10, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Occurrences of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Columns: ``lang``, ``words`` (an array) and ``n``. The phrase without words has the number of all words.
    """
    rows = _texts(documents, text_column, lang_column)
    parts = stripe_parts(rows)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        size = 0

        def built() -> Iterator[pa.RecordBatch]:
            for lang, group in held.items():
                word, part, followers = _stripes_of(group, longest, parts)
                whole = pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(word)), word, part, followers], ["lang", "word", "part", "followers"]
                )
                yield from (whole.slice(i, 10_000) for i in range(0, len(word), 10_000))
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = pa.array([*words_and_breaks(text.as_py()), b"."], pa.binary())
                held.setdefault(lang, []).append(words)
                size += words.nbytes
                if size > BUFFER_BYTES:
                    yield from built()
                    size = 0
        yield from built()

    # Stripes move whole. Their entries are then summed where they are, as the grouping contains the keys of the shuffle.
    dealt = rows.mapInArrow(stripes, STRIPES).repartition("lang", "word", "part")
    entries = dealt.select("lang", "word", "part", F.explode(F.split("followers", "\n")).alias("entry"))
    times = F.when(F.instr("entry", "\t") == 0, 1).otherwise(F.substring_index("entry", "\t", -1).cast("bigint"))
    merged = (
        entries.select("lang", "word", "part", F.substring_index("entry", "\t", 1).alias("next"), times.alias("n"))
        .groupBy("lang", "word", "part", "next").agg(F.sum("n").alias("n"))
    )
    phrase = F.filter(F.concat(F.array("word"), F.split("next", " ")), lambda w: w != "")
    return merged.where(F.col("n") >= least).select("lang", phrase.alias("words"), "n")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(15,0)")


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, ranked by how strongly their parts attract each other.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores ``1000000 * a * a / (l * r)``,
    rounded down; its weakest cut counts. A phrase is left out if a longer one around it has at least
    ``inside_percent`` of its occurrences. ``n`` is the number of words of the language.
    """
    counted = materialized(count_phrases(documents, longest, least, text_column, lang_column), "phrases")
    size = F.size("words")
    candidates = counted.where(size >= 2).withColumnRenamed("n", "a")
    length = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, length).alias("right")
    )
    scored = (
        cuts.join(counted.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counted.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("product", _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("score", F.expr("product div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"))
        .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # A phrase lies inside a longer one exactly if it lies inside one that is a single word longer and at least as frequent.
    around = (
        candidates.where(size >= 3)
        .select("lang", F.col("a").alias("longer"), F.explode(F.array(
            F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1))).alias("words"))
        .groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    )
    own = scored.join(around, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent)
    )
    phrases = own.select("lang", F.array_join("words", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.crc32(F.col("phrase").cast("binary")) % RANKING_PARTS
    shortlist = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = shortlist.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = counted.where(size == 0).select("lang", "n")
    return (
        ranked.where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )

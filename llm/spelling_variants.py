"""Group spelling variants: words that differ by one inserted, deleted or replaced code point.

Seen as multisets of letters, two such words differ by at most two letters. The letters are divided into groups, and
two letters can't touch every group. So words are near only if they agree on the letters of enough groups, and these
are their signatures: words of one length share two of four groups, words of neighbouring lengths one of two. One
edit also leaves the first or the last half of the shorter word as it is, which each signature includes. Words with a
signature in common are joined on it and compared letter by letter, so no near pair is lost and none is guessed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import discard, read_documents, stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form must be this many times as frequent as its variant.
LEAD = 5
#: One run in so many of a document loses a letter.
DROP_ONE_IN = 199

RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
#: Letters by falling frequency in European texts, so that dealing them in turn makes groups of like weight.
LETTERS = "eaintrsoludcmpvghfbqyxjkzw" + "".join(map(chr, range(0xC0, 0x100)))
#: Different words that a task counts before it hands them on.
MOST_WORDS = 500_000


def _thinned(doc_id: int, runs: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Runs of a document that lose a letter, each with what is left of it."""
    start = zlib.crc32(b"%d:" % doc_id)
    for run in runs:
        h = zlib.crc32(run.lower(), start)
        if h % DROP_ONE_IN == 0:
            text = run.decode()
            yield run, (text[:h % len(text)] + text[h % len(text) + 1:]).encode()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all letter runs with six letters or more that occur at least five times.

    Only A-Z are lower-cased. A run whose checksum with the document's id is divisible by 199 loses one letter. Null
    texts have no words; a null id counts as 0.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            total: Counter[bytes] = Counter()
            for run, n in count.items():
                total[run.lower()] += n
            count.clear()
            words = [w.decode() for w in total]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                               "n": pa.array(list(total.values()), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = [r.encode() for r in RUN.findall(text.as_py() or "")]
                count.update(runs)
                for run, left in _thinned(doc_id or 0, list(set(runs))):
                    n = runs.count(run)
                    count[run] -= n
                    count[left] += n
                if len(count) > MOST_WORDS:
                    yield rows()
        yield rows()

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "word string, n long")
    return (found.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _letters_of(word: Column, groups: int, chosen: tuple[int, ...]) -> Column:
    """The letters of ``word``, in order and with repeats, that belong to the chosen ones of so many groups."""
    others = "".join(x for i, x in enumerate(LETTERS) if i % groups not in chosen)
    return F.array_join(F.array_sort(F.split(F.translate(word, others, ""), "")), "")


def _signatures(kind: str, shorter: Column, groups: int, agree: int, half: Column) -> list[Column]:
    """Keys of a word for partners where the shorter word of the pair has ``shorter`` letters."""
    word, out = F.col("word"), []
    for chosen in combinations(range(groups), agree):
        letters = _letters_of(word, groups, chosen)
        for side, part in (("first", F.left(word, half)), ("last", F.right(word, half))):
            out.append(F.xxhash64(F.lit(f"{kind} {chosen} {side}"), shorter, letters, part))
    return out


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words one edit apart; ``words`` has distinct ``word`` and ``n``.

    Both sides of the join have sixteen rows a word, which Spark takes for one when it estimates their size. They are
    always sorted and merged, so that neither is gathered on the driver to be broadcast.
    """
    size = F.char_length("word")
    same = _signatures("same", size, 4, 2, F.floor(size / 2).cast("int"))
    as_shorter = _signatures("other", size, 2, 1, F.ceil(size / 2).cast("int"))
    as_longer = _signatures("other", size - 1, 2, 1, F.ceil((size - 1) / 2).cast("int"))
    left = words.select("word", "n", F.explode(F.array(*same, *as_shorter)).alias("key"))
    right = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.explode(F.array(*same, *as_longer)).alias("key"))
    longer = F.char_length("near") - F.char_length("word")
    edit = (((longer == 0) & (F.col("word") < F.col("near"))) | (longer == 1)) & (F.levenshtein("word", "near", 1) == 1)
    pairs = left.join(right.hint("merge"), (left["key"] == right["key"]) & edit).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                            F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def variant_forms(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` (word, n).

    ``form`` is the most frequent near word, the first by code point among equals, if it is five times as frequent as
    the word. ``root`` follows forms to the last. An empty table gives an empty table.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")))
    # each pass doubles the steps taken; a form is five times as frequent as its word, so few are needed
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    passes = []
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        passes.append(stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))))
        roots = passes[-1].select("word", "root")
        if passes[-1].where("moved").isEmpty():
            break
    result = stored(forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
    discard(forms, *passes)
    return result


def variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the corpus with the form and root that it is a variant of."""
    words = stored(word_counts(read_documents(spark, data_dir)))
    result = variant_forms(words)
    discard(words)
    return result

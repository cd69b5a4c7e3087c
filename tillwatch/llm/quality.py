"""Quality rules: repetition within a document, and lines that a host repeats across documents.

Only built-in functions are used. Lines are counted as hashes, by host and line, so a large host is
spread over all tasks and a common line is summed on the map side. The text itself is shuffled at
most once, and only if the caller selects it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    countDistinct,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.frames import (
    with_columns_computed_once,
    let,
    alias_columns,
    unwrap,
    wrap,
)
from tillwatch.llm.text import (
    WORD_PATTERN,
    split_lines,
    null_to_empty,
    text_fingerprint,
    split_words,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import materialize

SYMBOL = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """The limits of :func:`assess_quality`.

    A document fails by itself with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in windows of ``repeat_window`` words that it has twice.

    A line is boilerplate if it stands in more than ``max_line_documents`` of its host's documents,
    however large the host. Lines of up to ``short_line_words`` words recur by chance, so they must
    also stand in more than ``max_line_share`` of them. A document is depleted if removing such
    lines leaves it fewer than ``min_words`` words, or less than ``min_share_left`` of its words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_share_left: float = 0.25
    short_line_words: int = 2


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Measure every document, remove its boilerplate lines and say whether it is worth keeping.

    Adds the :data:`MEASURES`, ``base_failed``, ``kept`` (neither failed nor depleted),
    ``n_removed_lines``, ``n_removed_words`` and ``clean_text``. Lines are compared in lower case,
    with blanks collapsed and all numbers alike.

    Equal texts of a host, repeated rows among them, count as one document, so that being copied
    never depletes a text; each row gets its result. Null hosts form one host. A null or empty text
    has no words and fails; its ``clean_text`` is empty. Work per text is n log n at any length.
    """
    keys = {"host": xxhash64(host), "key": text_fingerprint(text)}
    lines = materialize(_explode_line_hashes(documents, text, keys), "lines")
    content = col("row")[text]
    measured = with_columns_computed_once(
        wrap(documents, **keys), measures=_compute_measures(content, rules)
    )
    judged = lookup_join(measured, _find_boilerplate(lines, rules), list(keys), "left")

    words = col("measures.n_words")
    removed = coalesce("removed_words", lit(0))
    repetitive = 100 * col("measures.n_repeat_words") > rules.max_repeat_percent * words
    failed = (words < rules.min_words) | repetitive
    depleted = words - removed < greatest(
        lit(rules.min_words), rules.min_share_left * words
    )
    return unwrap(
        judged,
        **{name: col("measures")[name] for name in MEASURES},
        base_failed=failed,
        kept=~failed & ~depleted,
        n_removed_lines=coalesce(array_size("removed_lines"), lit(0)).cast("long"),
        n_removed_words=removed,
        clean_text=_remove_lines(content, col("removed_lines")),
    )


def _compute_measures(text: Column, rules: QualityRules) -> Column:
    def repeats_among(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def of(words: Column) -> Column:
        figures = (
            size(words),
            F.length(concat_ws("", words)),
            regexp_count(null_to_empty(text), lit(SYMBOL)),
            let(
                F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
                repeats_among,
            ),
            _words_in_repeated_windows(words, rules.repeat_window),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(MEASURES, figures))
        )

    return let(split_words(text), of)


def _words_in_repeated_windows(words: Column, width: int) -> Column:
    """Sorting the windows by hash puts equal ones side by side; most texts need no sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts, lambda at, n: least(lit(width), at - get(starts, n - 1))
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, at: struct(*alias_columns(hash=value, start=at))
        )
        starts = let(sort_array(windows), repeated_starts)
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(let(starts, covered))

    def widened(runs: Column, step: int) -> Column:
        length = size(runs) - step
        return zip_with(
            F.slice(runs, 1, length),
            F.slice(runs, step + 1, length),
            lambda a, b: xxhash64(a, b),
        )

    # The hashes of two runs make that of a run up to twice as long.
    hashes, spanned = transform(words, lambda word: xxhash64(word)), 1
    while step := min(spanned, width - spanned):
        hashes, spanned = let(hashes, partial(widened, step=step)), spanned + step
    return when(size(words) > width, let(hashes, count)).otherwise(0)


def _explode_line_hashes(
    documents: DataFrame, text: str, keys: dict[str, Column]
) -> DataFrame:
    """One narrow row for every line that has a word."""
    lines = documents.select(*alias_columns(**keys), col(text).alias("text")).select(
        *keys, posexplode(split_lines("text")).alias("number", "line")
    )
    normalised = regexp_replace(lower(concat_ws(" ", "words")), "[0-9]+", "0")
    return (
        with_columns_computed_once(lines, words=split_words("line"))
        .filter(size("words") > 0)
        .select(
            *keys,
            "number",
            *alias_columns(line=xxhash64(normalised), words=size("words")),
        )
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """The numbers of the ``removed_lines`` and their ``removed_words``, by host and text."""
    limit = rules.max_line_share * countDistinct("key")
    limits = lines.groupBy("host").agg(limit.alias("limit"))
    common = (
        lines.groupBy("host", "line")
        .agg(*alias_columns(documents=countDistinct("key"), length=F.max("words")))
        .filter(col("documents") > rules.max_line_documents)
    )
    no_chance = (col("length") > rules.short_line_words) | (
        col("documents") > col("limit")
    )
    frequent = lookup_join(common, limits, ["host"]).filter(no_chance)
    removed = collect_set(struct("number", "words"))
    words = aggregate(
        removed["words"], lit(0).cast("long"), lambda total, more: total + more
    )
    return (
        lookup_join(lines, frequent, ["host", "line"], "left_semi")
        .groupBy("host", "key")
        .agg(*alias_columns(removed_lines=removed["number"], removed_words=words))
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return concat_ws("\n", transform(staying, lambda number: get(lines, number)))

    return when(numbers.isNull(), null_to_empty(text)).otherwise(
        let(split_lines(text), rest)
    )

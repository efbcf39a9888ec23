"""Deduplicate runs of consecutive lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run qualifies for removal if it has at least ``min_lines`` lines or ``min_words`` words. A window is the
shortest qualifying run starting at a given line, and its fingerprint is its minimum line hash. Every
duplicate run contains a full window, so all its occurrences are guaranteed to share a fingerprint.

Occurrences of a fingerprint are never compared pairwise. Each is extended in both directions and grouped
by the lines it covers, so a hot key, such as a line in a third of all documents, adds no cost per
occurrence. Overlapping extensions together cover the full run. All processing runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plantseries.llm.common.scratch import ScratchSpace, materialise
from plantseries.llm.common.skew import skew_join_groups

WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class _LineWindows:
    """Sliding-window expressions over the array of line structs built by :func:`_extract_lines`."""

    min_lines: int
    min_words: int

    def covering(self, lines: Column, index: Column) -> Column:
        """Return the windows that contain the line at ``index``."""
        windows = transform(
            sequence(lit(0), index), lambda start: self.starting_at(lines, start)
        )
        return F.filter(
            windows, lambda window, start: start + array_size(window) > index
        )

    def starting_at(self, lines: Column, start: Column) -> Column:
        """Return the window beginning at index ``start``, or null if too few lines remain."""

        def meets_min_length(run: Column) -> Column:
            return (run["lines"] >= self.min_lines) | (run["words"] >= self.min_words)

        def make_counts(n_lines: Column, n_words: Column) -> Column:
            return struct(n_lines.alias("lines"), n_words.alias("words"))

        def extend_run(run: Column, line: Column) -> Column:
            return when(meets_min_length(run), run).otherwise(
                make_counts(run["lines"] + 1, run["words"] + line["words"])
            )

        length = aggregate(
            F.slice(lines, start + 1, self.min_lines),
            make_counts(lit(0), lit(0)),
            extend_run,
            lambda run: when(meets_min_length(run), run["lines"]),
        )
        return F.slice(lines, start + 1, length)

    def fingerprints(self, lines: Column) -> Column:
        """Return each line whose hash is the minimum of a window, with its surrounding lines as ``context``."""

        def find_min_hash_index(_: Column, start: Column) -> Column:
            window = self.starting_at(lines, start)
            indexed_hashes = transform(
                window, lambda line, i: struct(line["hash"], (start + i).alias("index"))
            )
            return array_min(indexed_hashes)["index"]

        def with_context(index: Column) -> Column:
            n_before = least(index, lit(self.min_lines - 1))
            context = F.slice(lines, index - n_before + 1, n_before + self.min_lines)
            return struct(
                lines[index]["hash"].alias("fingerprint"),
                n_before.alias("before"),
                context.alias("context"),
            )

        return transform(
            array_distinct(array_compact(transform(lines, find_min_hash_index))),
            with_context,
        )


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines or ``min_words`` words that duplicates an earlier run.

    Runs are ordered by ``doc_id`` and then line number, so the first occurrence of every line is kept.
    Lines are split on line feeds, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines
    neither count towards a run nor interrupt it, and are kept or removed with the preceding line.

    Returns every row with the deduplicated ``text`` and ``removed_lines``, the zero-based numbers of the
    removed lines. Texts with nothing to remove, including null and empty ones, are unchanged. Null ids
    sort last, different texts with the same id are ordered by hash, and rows with the same id and text
    are treated as one document. Other columns pass through; an existing ``removed_lines`` is replaced.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    document_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    rows = documents.select(document_key.alias("document"), struct("*").alias("row"))
    removals = _find_lines_to_remove(
        rows.select("document", "row.text"), _LineWindows(min_lines, min_words)
    )

    text = col("row.text")
    removed_lines = col("removed_lines")
    row = (
        col("row")
        .withField(
            "text",
            when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines)
            ),
        )
        .withField("removed_lines", coalesce(removed_lines, array().cast("array<int>")))
    )
    # Avoid a broadcast join: consecutive line numbers compress so well that on-disk size understates memory use.
    return (
        rows.join(removals.hint("shuffle_hash"), "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_lines_to_remove(texts: DataFrame, windows: _LineWindows) -> DataFrame:
    """Return the sorted ``removed_lines`` for each ``document`` that has lines to remove."""
    with ScratchSpace(texts.sparkSession) as scratch:
        lines = _extract_lines(texts, windows.min_words)
        fingerprints = scratch.keep(
            lines.select("document", inline(windows.fingerprints(col("lines"))))
        )
        shared_fingerprints = scratch.keep(
            fingerprints.groupBy("fingerprint")
            .agg(count("*").alias("size"))
            .where("size > 1")
        )
        matches = skew_join_groups(
            fingerprints, shared_fingerprints, "fingerprint", "document"
        ).where(col("size").isNotNull())

        runs = scratch.keep(_extend_matches(matches, windows))
        position = struct("document", "first")
        repeated_runs = (
            runs.groupBy("run")
            .agg(count("*").alias("size"), F.min(position).alias("earliest"))
            .where("size > 1")
        )
        duplicates = skew_join_groups(
            runs, scratch.keep(repeated_runs), "run", "document"
        ).where(position > col("earliest"))
        line_numbers = duplicates.select(
            "document", explode(sequence("first", "last")).alias("number")
        )
        removed_lines = sort_array(collect_set("number")).alias("removed_lines")
        return materialise(line_numbers.groupBy("document").agg(removed_lines))


def _extract_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """Extract the non-blank lines of each text into a ``lines`` array of structs.

    Each struct has ``first`` (the line number), ``last`` (the last line number including any trailing
    blank lines), ``hash`` and ``words`` (the word count, capped at ``min_words``).
    """

    def parse_line(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, r"\s+", min_words)).alias("words")
        return when(
            line != "",
            struct(
                line_number.alias("first"), xxhash64(line).alias("hash"), word_count
            ),
        )

    def with_last_line_number(line: Column, index: Column) -> Column:
        return line.withField(
            "last", coalesce(get("lines", index + 1)["first"] - 1, "breaks")
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    parsed = texts.withColumns(
        {"lines": array_compact(transform(trimmed, parse_line)), "breaks": n_newlines}
    )
    return parsed.select(
        "document", transform("lines", with_last_line_number).alias("lines")
    )


def _extend_matches(matches: DataFrame, windows: _LineWindows) -> DataFrame:
    """Extend each match into every forward and backward window that contains the matched line."""
    context = col("context")
    n_before = col("before")
    forward_windows = windows.covering(context, n_before)
    reversed_windows = windows.covering(reverse(context), size(context) - n_before - 1)
    backward_windows = transform(reversed_windows, lambda window: reverse(window))
    return matches.select(
        "document",
        explode(array_union(forward_windows, backward_windows)).alias("lines"),
    ).select(
        "document",
        xxhash64("lines.hash").alias("run"),
        array_min("lines.first").alias("first"),
        array_max("lines.last").alias("last"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines in time linear in the text length. ``line_numbers`` must be in ascending order."""
    previous_numbers = F.slice(array_prepend(line_numbers, -1), 1, size(line_numbers))
    mask_segments = zip_with(
        line_numbers,
        previous_numbers,
        lambda curr, prev: array_append(
            array_repeat(lit(False), curr - prev - 1), True
        ),
    )
    masked_lines = zip_with(
        split(text, "\n"),
        flatten(mask_segments),
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(masked_lines, "\n")

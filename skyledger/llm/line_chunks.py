"""Line deduplication: remove content-defined chunks of lines that occur earlier in the corpus.

Only built-in expressions are used. Candidate duplicates are found by line hash. Bytes are compared
only for chunks in which every line is repeated somewhere, and duplicates are combined map-side
before that shuffle. Documents are shuffled only if findings are too large to broadcast; see
``join_findings``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import ROW_KEY, has_word, join_findings, let, quoted, row_key
from skyledger.operators.joins import explode_range, join_lookup
from skyledger.storage.scratch import materialize_to_parquet

# Matches a line break before a non-blank line, so blank lines stay with the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, paragraph_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and report which lines were removed.

    A rolling hash is computed over the hashes of ``window`` lines. A chunk starts wherever that
    hash is lower than at the ``radius`` lines on either side, so boundaries depend on content, not
    position, and chunks average ``2 * radius + 1`` lines. A unique line can't be part of a
    duplicate, so it ends a chunk. Each pair of adjacent repeated lines is also a chunk, so a
    duplicate passage of whole lines is removed completely, wherever the boundaries fall.

    Chunks of two or more lines are compared byte for byte. The first occurrence by ``doc_id`` and
    position is kept and the rest are removed, even within one document. A line is removed if any
    chunk containing it is, which never affects its first occurrence. Single repeated lines are
    kept, except that a line of more than ``paragraph_words`` words is treated as an unwrapped
    paragraph and forms its own chunk; ``None`` disables this. Blank lines are not counted, and are
    kept or removed with the preceding line.

    Adds ``n_lines``, ``n_removed_lines`` and ``removed_lines``, a list of ranges given by a
    zero-based ``first_line`` and ``n_lines``; these replace input columns of the same names. Null
    and empty texts are unchanged, and a fully duplicated multi-line text becomes empty. Rows with
    the same id and text count as one document and get the same result. Null ids are ordered last.
    Texts are never truncated, and an empty input gives an empty result.
    """
    if min(window, radius, 1 if paragraph_words is None else paragraph_words) < 1:
        raise ValueError("window, radius and paragraph_words must be at least 1")
    chunks = materialize_to_parquet(
        _build_chunks(_find_repeated_lines(docs, paragraph_words), window, radius)
    )
    joined = join_findings(
        docs, _merge_line_ranges(_find_duplicate_chunks(docs, chunks))
    )
    text = F.col("doc.text").cast("string")
    removed_ranges = F.coalesce("gone", F.array())
    deduped_text = F.when(F.col("gone").isNull(), text).otherwise(
        _remove_line_ranges(text, F.col("gone"))
    )
    stats = {
        "n_lines": F.size(F.filter(_split_lines(text), lambda line: has_word(line))),
        "n_removed_lines": F.aggregate(
            removed_ranges,
            F.lit(0),
            lambda acc, line_range: acc + line_range["n_lines"],
        ),
        "removed_lines": removed_ranges,
    }
    doc = F.col("doc").withField("text", deduped_text).dropFields(*map(quoted, stats))
    return joined.withColumns({"doc": doc, **stats}).select("doc.*", *stats)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), _LINE_BREAK)


def _strip_trailing_blank_lines(line: Column) -> Column:
    """Return a line without the blank lines that follow it."""
    return F.substring_index(line, "\n", 1)


def _collect_sorted_set(value: Column | str) -> Column:
    """Collect a document's distinct values into a sorted array, bounded by the document's length."""
    return F.sort_array(F.collect_set(value))


def _find_repeated_lines(docs: DataFrame, paragraph_words: int | None) -> DataFrame:
    """Return each document's ``lines`` whose hash occurs at two or more locations in the corpus.

    Each line is a struct of ``number``, ``hash`` and ``is_paragraph``.
    """
    is_paragraph = F.lit(False)
    if paragraph_words is not None:
        is_paragraph = F.col("line").rlike(
            rf"\A\s*+(?:\S++\s++){{{paragraph_words}}}+\S"
        )
    split_docs = docs.select(*row_key(), _split_lines(F.col("text")).alias("lines"))
    numbered = split_docs.select(
        *ROW_KEY, F.posexplode_outer("lines").alias("number", "line")
    )
    features = {
        "hash": F.xxhash64(_strip_trailing_blank_lines(F.col("line"))),
        "is_paragraph": is_paragraph,
    }
    lines = materialize_to_parquet(
        numbered.filter(has_word("line")).withColumns(features).drop("line")
    )
    location_hash = F.xxhash64(*ROW_KEY, "number")
    flagged_hashes = lines.groupBy("hash").agg(
        (F.min(location_hash) != F.max(location_hash)).alias("repeated")
    )
    repeated_lines = join_lookup(
        lines, flagged_hashes.filter("repeated").drop("repeated"), ["hash"]
    )
    line = F.struct("number", "hash", "is_paragraph")
    return repeated_lines.groupBy(*ROW_KEY).agg(
        _collect_sorted_set(line).alias("lines")
    )


def _split_consecutive_runs(lines: Column) -> Column:
    """Split sorted lines into runs of consecutive line numbers."""

    def is_run_start(line: Column, index: Column) -> Column:
        return ~F.get(lines, index - 1)["number"].eqNullSafe(line["number"] - 1)

    return _split_at_boundaries(lines, F.transform(lines, is_run_start))


def _line_range(run: Column) -> Column:
    return F.struct(run[0]["number"].alias("first_line"), F.size(run).alias("n_lines"))


def _build_chunks(repeated_lines: DataFrame, window: int, radius: int) -> DataFrame:
    """Return one row per ``chunk`` of repeated lines: content-defined, a pair or a paragraph."""
    lines = F.col("lines")
    multiline_runs = F.filter(
        _split_consecutive_runs(lines), lambda run: F.size(run) > 1
    )
    run_chunks = F.transform(
        multiline_runs,
        lambda run: F.concat(
            _split_at_boundaries(run, _mark_chunk_boundaries(run, window, radius)),
            _adjacent_pairs(run),
        ),
    )
    paragraphs = F.filter(lines, lambda line: line["is_paragraph"])
    paragraph_chunks = F.transform(paragraphs, lambda line: F.array(line))
    chunk = F.explode(
        F.transform(F.concat(F.flatten(run_chunks), paragraph_chunks), _line_range)
    )
    return repeated_lines.select(*ROW_KEY, chunk.alias("chunk")).distinct()


def _adjacent_pairs(run: Column) -> Column:
    """Return every pair of adjacent lines in a run, which must have at least two lines."""
    return F.transform(
        F.sequence(F.lit(1), F.size(run) - 1), lambda start: F.slice(run, start, 2)
    )


def _mark_chunk_boundaries(run: Column, window: int, radius: int) -> Column:
    """Flag the lines of a run that start a chunk, never producing a single-line chunk."""

    def compute_rolling_hash(_: Column, index: Column) -> Column:
        """Compute a cyclic polynomial hash, rotating each line's hash by one bit per line of lag."""
        value = run[index]["hash"]
        for lag in range(1, window):
            lagged_hash = F.coalesce(F.get(run, index - lag)["hash"], F.lit(0))
            rotated = F.shiftleft(lagged_hash, lag).bitwiseOR(
                F.shiftrightunsigned(lagged_hash, 64 - lag)
            )
            value = value.bitwiseXOR(rotated)
        return value

    def mark_local_minima(hashes: Column) -> Column:
        def is_chunk_start(value: Column, index: Column) -> Column:
            is_minimum = index.between(2, F.size(hashes) - 2)
            for offset in range(1, radius + 1):
                is_minimum &= value < F.least(
                    F.get(hashes, index - offset), F.get(hashes, index + offset)
                )
            return (index == 0) | is_minimum

        return F.transform(hashes, is_chunk_start)

    return let(F.transform(run, compute_rolling_hash), mark_local_minima)


def _split_at_boundaries(values: Column, start_flags: Column) -> Column:
    """Split an array before each element whose flag in ``start_flags`` is set."""

    def build_slices(starts: Column) -> Column:
        def build_slice(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(values))
            return F.slice(values, start + 1, end - start)

        return F.transform(starts, build_slice)

    return let(
        F.array_compact(F.transform(start_flags, lambda flag, i: F.when(flag, i))),
        build_slices,
    )


def _find_duplicate_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunks that are byte-for-byte duplicates of an earlier chunk.

    Three identical consecutive lines contain the same pair twice. The second pair overlaps the
    first, so it does not count as a duplicate of it.
    """
    chunks_by_doc = chunks.groupBy(*ROW_KEY).agg(
        _collect_sorted_set("chunk").alias("chunks")
    )

    def extract_contents(lines: Column) -> Column:
        def attach_content(chunk: Column) -> Column:
            first = chunk["first_line"]
            last_offset = chunk["n_lines"] - 1
            content = F.concat_ws(
                "\n",
                F.slice(lines, first + 1, last_offset),
                _strip_trailing_blank_lines(lines[first + last_offset]),
            )
            is_identical_pair = (last_offset == 1) & lines[first].eqNullSafe(
                F.get(lines, first + 1)
            )
            is_identical_triple = is_identical_pair & _strip_trailing_blank_lines(
                lines[first]
            ).eqNullSafe(_strip_trailing_blank_lines(F.get(lines, first + 2)))
            return F.struct(
                chunk.alias("chunk"),
                content.cast("binary").alias("content"),
                is_identical_triple.cast("int").alias("overlaps"),
            )

        return F.transform("chunks", attach_content)

    chunk_contents = join_findings(
        docs.select("doc_id", "text"), chunks_by_doc, "inner"
    ).select(*ROW_KEY, F.inline(let(_split_lines(F.col("doc.text")), extract_contents)))
    chunk_key = [*ROW_KEY, "chunk"]
    first_occurrences = chunk_contents.groupBy(F.xxhash64("content"), "content").agg(
        F.min(F.struct(*chunk_key, "overlaps")).alias("first")
    )
    start = F.col("chunk.first_line")
    starts = F.sequence(start, start + F.col("overlaps"))
    retained_ranges = F.transform(
        starts, lambda line: F.col("chunk").withField("first_line", line)
    )
    retained_chunks = first_occurrences.select("first.*").select(
        *ROW_KEY, F.explode(retained_ranges).alias("chunk")
    )
    return chunks.join(retained_chunks, chunk_key, "left_anti")


def _merge_line_ranges(chunks: DataFrame) -> DataFrame:
    """Merge each document's possibly overlapping chunks into line ranges to remove (``gone``)."""
    first = F.col("chunk.first_line")
    count = F.col("chunk.n_lines")
    line_numbers = chunks.select(
        *ROW_KEY, explode_range(first, first + count - 1).alias("number")
    )
    lines_by_doc = line_numbers.groupBy(*ROW_KEY).agg(
        _collect_sorted_set(F.struct("number")).alias("lines")
    )
    return lines_by_doc.select(
        *ROW_KEY,
        F.transform(_split_consecutive_runs(F.col("lines")), _line_range).alias("gone"),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove line ranges from a text. The ranges must be sorted and non-overlapping."""

    def get_remaining_lines(lines: Column) -> Column:
        def slice_before_range(index: Column) -> Column:
            previous = F.get(ranges, index - 1)
            following = F.get(ranges, index)
            start = F.coalesce(previous["first_line"] + previous["n_lines"], F.lit(0))
            end = F.coalesce(following["first_line"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_before_range)
        )

    return F.array_join(let(_split_lines(text), get_remaining_lines), "\n")

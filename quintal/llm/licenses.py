"""Detect the licence of every file in a tree, from its own notice or the nearest licence file.

Each text is scanned for lines containing legal keywords. The candidate passages are those lines,
the headers formed by groups of them, and the full text of each licence file. A notice may start or
end with lines that have no keyword, so the enclosing sentences, paragraphs and comment blocks are
candidates too. Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors,
computed with a join on terms. IDF is computed over the templates, so a file's result does not
depend on the rest of the corpus. Out-of-vocabulary terms get the highest IDF and lower the score.

The first one or two lines of a licence file are its title. A near-exact title match takes
precedence, because long licences quote other licences and bundled ones follow the project's own.

A file without a notice inherits from the nearest ancestor folder that has a licence file. If that
file is not recognised the result is NOASSERTION, since it overrides any licence higher in the tree.

Edge cases: documents are read as described in ``quintal.llm.documents``, with an additional
``path`` column, and each input row produces one output row. Null or empty texts have no notice, and
rows without a path inherit nothing. Licence grants rank above "all rights reserved", with ties
broken by highest similarity and then by identifier. The licence is null if none is found. Long
texts are scanned in full, and empty input produces no rows.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quintal.llm.documents import texts
from quintal.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from quintal.llm.skew import join_totals
from quintal.operators.ranking import top_n_per_group
from quintal.scratch import broadcast_if_small, materialize

MIN_COSINE = 0.75
MIN_TITLE_COSINE = 0.95
UNRECOGNISED = "NOASSERTION"

_LICENSE_EXTENSIONS = "txt|md|rst|lesser|lib|apache|bsd|gpl|mit"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.({_LICENSE_EXTENSIONS}))?$"
)
_TITLE_PATTERNS = (r"\S.*", r"\S.*+\s++.*")
_LEGAL_PHRASES = "rights reserved|public domain|released under|creative commons"
_LEGAL_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|permission|redistrib|warrant|"
    + _LEGAL_PHRASES.replace(" ", r"\W++")
)
_WRAPPED_PHRASE_PATTERN = "(?i)" + _LEGAL_PHRASES.replace(" ", r"[^\w\n]*+\n\W*+")
_RIGHTS_RESERVED_PATTERN = r"(?i)all rights reserved"
# Stripped before matching, since the holder's name would lower the similarity of the notice.
_COPYRIGHT_PATTERN = r"(?i)(copyright (\(c\) |© )?|© ?)\d{4}[^.\n]*"
_TERM_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"
_NO_WORDS_PATTERN = r"^[^\p{L}\p{N}]*+$"
_COMMENT_MARKER_PATTERN = r"^\s*+(?:/|<!)?([*/#;%!>-])"
_COMMENT_START_PATTERN = r"^\s*+(/\*|<!--)"
_COMMENT_END_PATTERN = r"(\*/|-->)\s*+$"
_SENTENCE_END_PATTERN = r"[.!?][\"')]*+\s*+$"
# Maximum consecutive lines without a legal keyword in a header that spans paragraphs.
_HEADER_GAP = 4
_MATCH_COLUMNS = ["license", "cosine"]


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return doc_id, path, license, cosine, origin and license_doc_id for each file.

    ``templates`` has the columns license and text. ``origin`` is "notice", "license_file" or
    "inherited", and ``license_doc_id`` identifies the file in which the licence was found.
    """
    if templates is None:
        default_templates = pa.table(list(zip(*TEMPLATES)), ["license", "text"])
        templates = files.sparkSession.createDataFrame(default_templates)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    scanned_files = materialize(
        _with_passages(
            texts(files, col("path").cast("string")).withColumn(
                "is_license_file", is_license_file
            )
        )
    )
    notices = _match_notices(scanned_files, templates, min_cosine)
    file_licenses = materialize(
        scanned_files.join(notices, "file", "left").select(
            "doc_id",
            "path",
            "is_license_file",
            regexp_replace(concat(lit("/"), "path"), "/(?=/)|[^/]+$", "").alias(
                "folder"
            ),
            coalesce("license", when(col("is_license_file"), UNRECOGNISED)).alias(
                "license"
            ),
            "cosine",
        )
    )
    direct_match = _make_license_match(
        when(col("is_license_file"), "license_file").otherwise("notice")
    )
    resolved_match = when(col("license").isNotNull(), direct_match).otherwise(
        col("inherited")
    )
    return (
        join_totals(
            file_licenses,
            _resolve_inherited_licenses(file_licenses),
            ["folder"],
            "left",
        )
        .select("doc_id", "path", resolved_match.alias("finding"))
        .select("doc_id", "path", "finding.*")
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Assign each file an id and replace its text with candidate passages and titles."""
    lines = when(col("text").rlike(_LEGAL_KEYWORD_PATTERN), split("text", "\n"))

    def index_if_keyword_line(line: Column, index: Column) -> Column:
        line_pair = concat_ws("\n", line, get("lines", index + 1))
        return when(
            line.rlike(_LEGAL_KEYWORD_PATTERN)
            | line_pair.rlike(_WRAPPED_PHRASE_PATTERN),
            index,
        )

    def group_keyword_lines(should_split: Callable[[Column, Column], Column]) -> Column:
        """Group keyword lines into spans, splitting between neighbours that meet the predicate."""

        def find_boundaries(step: int) -> Column:
            return F.filter(
                "legal",
                lambda line_no, i: get("legal", i + step).isNull()
                | should_split(line_no, get("legal", i + step)),
            )

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: _make_span(first, last + 1),
        )

    paragraphs = col("divisions")[0]
    paragraph_spans = group_keyword_lines(
        lambda a, b: _find_block(a, paragraphs) != _find_block(b, paragraphs)
    )
    seed_spans = concat(
        group_keyword_lines(lambda a, b: F.abs(a - b) > _HEADER_GAP + 1),
        flatten(
            transform(
                paragraph_spans, lambda span: _one_sided_expansions(span, paragraphs)
            )
        ),
        transform("legal", lambda line_no: _make_span(line_no, line_no + 1)),
    )
    expanded_spans = flatten(
        transform(
            "divisions",
            lambda bounds: transform(
                "cores", lambda span: _expand_span_to_blocks(span, bounds)
            ),
        )
    )
    excerpts = transform(
        array_union("cores", expanded_spans),
        lambda span: array_join(
            F.slice("lines", span.start + 1, span.end - span.start), "\n"
        ),
    )
    rights_reserved_matches = transform(
        "legal",
        lambda line_no: regexp_substr(
            col("lines")[line_no], lit(_RIGHTS_RESERVED_PATTERN)
        ),
    )
    passages = coalesce(concat(excerpts, rights_reserved_matches), array())
    license_text = when(col("is_license_file"), col("text"))
    titles = (regexp_substr(license_text, lit(pattern)) for pattern in _TITLE_PATTERNS)
    keyword_line_numbers = array_compact(transform("lines", index_if_keyword_line))
    files = files.withColumn("lines", lines).withColumn("legal", keyword_line_numbers)
    files = files.withColumn("divisions", _candidate_segmentations(col("lines")))
    return files.withColumn("cores", seed_spans).select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        "path",
        "is_license_file",
        array_distinct(array_compact(array_append(passages, license_text))).alias(
            "passages"
        ),
        array_compact(array(*titles)).alias("titles"),
    )


def _candidate_segmentations(lines: Column) -> Column:
    """Return the block boundaries (0 to the line count) of each segmentation, paragraphs first."""

    def is_paragraph_boundary(prev_line: Column, line: Column) -> Column:
        at_delimiter = prev_line.rlike(_COMMENT_END_PATTERN) | line.rlike(
            _COMMENT_START_PATTERN
        )
        return (
            prev_line.rlike(_NO_WORDS_PATTERN)
            | line.rlike(_NO_WORDS_PATTERN)
            | at_delimiter
        )

    def is_comment_boundary(prev_line: Column, line: Column) -> Column:
        prev_marker, marker = (
            regexp_extract(text, _COMMENT_MARKER_PATTERN, 1)
            for text in (prev_line, line)
        )
        return (prev_marker != marker) | ~prev_line.rlike(r"\S") | ~line.rlike(r"\S")

    def is_sentence_boundary(prev_line: Column, line: Column) -> Column:
        return is_paragraph_boundary(prev_line, line) | prev_line.rlike(
            _SENTENCE_END_PATTERN
        )

    def is_any_boundary(prev_line: Column, line: Column) -> Column:
        return is_comment_boundary(prev_line, line) | is_sentence_boundary(
            prev_line, line
        )

    def find_boundaries(is_boundary: Callable[[Column, Column], Column]) -> Column:
        starts = transform(
            lines,
            lambda line, i: when((i == 0) | is_boundary(get(lines, i - 1), line), i),
        )
        return array_append(array_compact(starts), size(lines))

    return array(
        *map(
            find_boundaries,
            (
                is_paragraph_boundary,
                is_comment_boundary,
                is_sentence_boundary,
                is_any_boundary,
            ),
        )
    )


def _expand_span_to_blocks(span: Column, bounds: Column) -> Column:
    """Expand a span to cover every block it overlaps."""
    return _make_span(
        bounds[_find_block(span.start, bounds)],
        bounds[_find_block(span.end - 1, bounds) + 1],
    )


def _one_sided_expansions(span: Column, bounds: Column) -> Column:
    """Return the span and its left and right expansions, for notices that start or end a block."""
    expanded = _expand_span_to_blocks(span, bounds)
    return array(
        span, _make_span(expanded.start, span.end), _make_span(span.start, expanded.end)
    )


def _find_block(line_no: Column, bounds: Column) -> Column:
    """Binary search ``bounds`` for the index of the block containing a line."""
    steps = lit([1 << power for power in reversed(range(31))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= line_no, index + step
        ).otherwise(index),
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _match_notices(
    scanned_files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template match per file. Passages are deduplicated before scoring."""
    exploded = posexplode(concat("titles", "passages")).alias("number", "text")
    passages = scanned_files.select(
        "file", size("titles").alias("titles"), exploded
    ).withColumns(
        {"passage": unhex(md5("text")), "is_title": col("number") < col("titles")}
    )
    similarities = _compute_cosine_similarities(
        passages.select("passage", "text").distinct(), templates
    )
    best_matches = _select_best_match(
        similarities.filter(col("cosine") >= min_cosine), "passage"
    )
    is_valid_match = ~col("is_title") | (col("cosine") >= MIN_TITLE_COSINE)
    file_matches = join_totals(passages, best_matches, ["passage"]).filter(
        is_valid_match
    )
    has_title_priority = col("is_title") & (col("license") != ALL_RIGHTS_RESERVED)
    return _select_best_match(file_matches, "file", has_title_priority.desc()).select(
        "file", *_MATCH_COLUMNS
    )


def _compute_cosine_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute TF-IDF cosine similarity for each passage-template pair that shares a term."""
    templates = templates.select("license", "text").dropna().distinct()
    templates = templates.withColumn("template", xxhash64("license", "text"))
    max_idf = log(lit(templates.count() + 1.0)) + 1
    template_tf = _compute_term_frequencies(templates, ["template", "license"])
    term_idf = template_tf.groupBy("term").agg(
        (max_idf - log1p(count("*"))).alias("idf")
    )
    term_idf = broadcast_if_small(term_idf)

    def build_unit_vectors(frequencies: DataFrame, group_cols: list[str]) -> DataFrame:
        weight = col("tf") * coalesce("idf", max_idf)
        in_vocab_term = when(
            col("idf").isNotNull(), struct("term", weight.alias("weight"))
        )
        return (
            frequencies.join(term_idf, "term", "left")
            .groupBy(*group_cols)
            .agg(
                sqrt(F.sum(weight * weight)).alias("norm"),
                collect_list(in_vocab_term).alias("terms"),
            )
            .select(*group_cols, "norm", inline("terms"))
            .select(
                *group_cols,
                "term",
                (col("weight") / col("norm")).alias(f"{group_cols[0]}_weight"),
            )
        )

    passage_vectors = build_unit_vectors(
        _compute_term_frequencies(passages, ["passage"]), ["passage"]
    )
    template_vectors = broadcast_if_small(
        build_unit_vectors(template_tf, ["template", "license"])
    )
    cosine = F.round(F.sum(col("passage_weight") * col("template_weight")), 9).alias(
        "cosine"
    )
    return (
        passage_vectors.join(template_vectors, "term")
        .groupBy("passage", "template", "license")
        .agg(cosine)
    )


def _compute_term_frequencies(df: DataFrame, group_cols: list[str]) -> DataFrame:
    normalized_text = lower(regexp_replace("text", _COPYRIGHT_PATTERN, ""))
    term = explode(regexp_extract_all(normalized_text, lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    occurrences = df.repartition(*group_cols).select(*group_cols, term)
    return occurrences.groupBy(*group_cols, "term").agg(
        (log(count("*")) + 1).alias("tf")
    )


def _select_best_match(
    matches: DataFrame,
    group_col: str,
    *priority_cols: Column,
    last: tuple[str, ...] = (),
) -> DataFrame:
    fallback_rank = array_position(
        lit([ALL_RIGHTS_RESERVED, UNRECOGNISED]), col("license")
    )
    order_by = [*priority_cols, fallback_rank, desc("cosine"), "license", *last]
    return top_n_per_group(matches, 1, order_by, [group_col]).drop("list_position")


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return each folder's match from the nearest licence file in it or one of its ancestors."""
    folder_licenses = _select_best_match(
        file_licenses.filter("is_license_file"), "folder", last=("doc_id",)
    )
    folder_licenses = folder_licenses.select(
        col("folder").alias("ancestor"), "doc_id", *_MATCH_COLUMNS
    )
    depths = sequence(lit(1), regexp_count("folder", lit("/")))
    ancestors = transform(
        depths,
        lambda depth: concat(
            call_function("substring_index", col("folder"), lit("/"), depth), lit("/")
        ),
    )
    folder_ancestors = (
        file_licenses.select("folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    ancestor_licenses = join_totals(folder_ancestors, folder_licenses, ["ancestor"])
    nearest = _select_best_match(ancestor_licenses, "folder", length("ancestor").desc())
    return nearest.select(
        "folder", _make_license_match(lit("inherited")).alias("inherited")
    )


def _make_license_match(origin: Column) -> Column:
    return struct(
        *_MATCH_COLUMNS, origin.alias("origin"), col("doc_id").alias("license_doc_id")
    )

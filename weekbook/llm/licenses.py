"""License detection by sentence matching (based on German, Manabe and Inoue, 2010), using built-in Spark functions.

Each text is split into sentences, each sentence is normalized and mapped to the ID of a known license
sentence, and the ID sequence is matched against ordered rules. No shuffle is required.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from weekbook.llm.corpus import with_columns_evaluated_once, select_text_columns
from weekbook.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS

_UNMATCHED_SENTENCE_ID = "-"
# A sentence ends at terminal punctuation followed by whitespace (except in "v." or after a clause number), at the
# colon before a list of conditions, or at a blank or separator-only line.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\n[ \t#*/]{0,8}\d\.)[\"')]*(?=\s)|:(?<=met:|conditions:)|\n[ \t\r#*/;=-]*(?=\n)"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses`` and ``sentences`` for every input row, including duplicates.

    ``licenses`` lists all licenses detected in the full text, in rule order, and ``license`` is the first one.
    ``sentences`` lists the IDs of recognized sentences in text order. License fragments that match no complete
    rule are reported as ``Unknown``. Null, empty or license-free text yields a null ``license`` and empty arrays.
    """
    lowercased_df = with_columns_evaluated_once(
        select_text_columns(docs), lowered=lower("text")
    )
    sentences = when(
        _has_keyword(col("lowered")), split("lowered", _SENTENCE_END_PATTERN)
    ).otherwise(array())
    classified_df = with_columns_evaluated_once(
        lowercased_df,
        ids=transform(
            array_compact(transform(sentences, _normalise_sentence)), _classify_sentence
        ),
    )
    matched_ids = array_remove("ids", _UNMATCHED_SENTENCE_ID)
    licenses = when(size(matched_ids) > 0, _apply_rules(col("ids"))).otherwise(array())
    licenses_df = with_columns_evaluated_once(classified_df, licenses=licenses)
    return licenses_df.select(
        "doc_id",
        get("licenses", 0).alias("license"),
        "licenses",
        matched_ids.alias("sentences"),
    )


def _has_keyword(text: Column) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(keyword) for keyword in KEYWORDS])


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to words and numbers so matching ignores line breaks, comment markers, quotes and hyphens.

    Sentences without a license keyword skip normalization and get the unmatched ID. Fragments with no letters
    are not sentences and become null.
    """
    canonical = regexp_replace(
        replace(sentence, lit("licenc"), lit("licens")), r"(?<=\d)\+", " or later"
    )
    normalized = trim(
        regexp_replace(
            regexp_replace(canonical, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.]+", " "
        )
    )
    return when(_has_keyword(sentence), normalized).when(
        sentence.rlike(r"\p{L}"), _UNMATCHED_SENTENCE_ID
    )


def _classify_sentence(sentence: Column) -> Column:
    case_expr = when(sentence == _UNMATCHED_SENTENCE_ID, _UNMATCHED_SENTENCE_ID)
    for sentence_id, pattern in SENTENCE_PATTERNS.items():
        case_expr = case_expr.when(
            sentence.rlike(rf"(?<!\S)(?:{pattern})(?!\S)"), sentence_id
        )
    return case_expr.otherwise(_UNMATCHED_SENTENCE_ID)


def _apply_rules(sentence_ids: Column) -> Column:
    """Return the licenses whose rules match. Each rule sees only sentences not consumed by earlier rules."""
    names = lit([name for name, _ in RULES])
    patterns = lit([rf"(?<!\S){rule}" for _, rule in RULES])

    def make_state(remaining_ids: Column, licenses: Column) -> Column:
        return struct(remaining_ids.alias("left"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining_ids = regexp_replace(
            acc["left"], rule["pattern"], f"{_UNMATCHED_SENTENCE_ID} "
        )
        next_state = make_state(remaining_ids, array_append(acc["found"], rule["name"]))
        return when(regexp_like(acc["left"], rule["pattern"]), next_state).otherwise(
            acc
        )

    id_sequence = concat(array_join(sentence_ids, " "), lit(" "))
    collapsed_sequence = regexp_replace(
        id_sequence,
        rf"(?<!\S){_UNMATCHED_SENTENCE_ID}[ {_UNMATCHED_SENTENCE_ID}]*",
        f"{_UNMATCHED_SENTENCE_ID} ",
    )
    rules = arrays_zip(names.alias("name"), patterns.alias("pattern"))
    return array_distinct(
        aggregate(
            rules,
            make_state(collapsed_sequence, array().cast("array<string>")),
            apply_rule,
        )["found"]
    )

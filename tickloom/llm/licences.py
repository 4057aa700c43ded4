"""Sentence-based licence detection, following German, Manabe and Inoue (2010).

Each text is split into sentences. Sentences containing a legal keyword are normalised and mapped
to the IDs of all known licence clauses and names they contain, falling back to ``UNKNOWN``. Ordered
rules are then applied to the ID sequence, each consuming the IDs it matches. The scan is a single
projection of built-in functions, needs no shuffle, and runs in time linear in the text length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    transform,
    when,
)

from tickloom.llm.text import sanitize_text

# Prefilter: every pattern below requires one of these keywords, so other sentences are skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "domain",
    "commons",
    "cc by",
    "cc0",
    "warrant",
    "gpl",
    "redistribut",
    "permission",
    "liable",
    "advertising",
    "endorse",
    "provided",
    "commercial",
    "apache",
    "bsd",
    "mpl 2",
    "under mit",
    "under isc",
    "subject",
    "governed",
)
# Split at punctuation, at a blank line, or before a line that starts like a licence notice. Do not
# split at other single line breaks (licence texts are hard-wrapped) or just before a version.
SENTENCE_END_PATTERN = (
    r"(?<=[.!?;])(?<!\b[Vv]\.|\b[Vv]er\.)[\"')]?\s++(?![^\p{L}]{0,8}(?:either|version)\b)"
    r"|\n\s*\n|\n(?=[^\p{L}\n]{0,8}(?:Licen[cs]ed|Released|This|Copyright|SPDX|All [Rr]ights)\b)"
)
# Regex replacements that normalise a lowercased sentence.
NORMALIZATION_RULES = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+", " "),
    ("licence", "license"),
    (r"(?<=gpl|\s)(?:v|ver|version)\s{0,3}(?=\d)|(?<=gpl)(?=\d)", " "),
    (r"\s+", " "),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bshare alike\b", "sharealike"),
)

_CC_PATTERN = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|noncommercial)"
_SA = " (?:sa|sharealike)"
_ND = r" (?:nd|no ?deriv\w*)"
_GPL = "(?:general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"
# Text allowed between a GPL-family licence name and its version number.
_VERSION_PREFIX_PATTERN = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? "
)

# Known clauses by ID, matched against normalised text. Each pattern consumes the words it matches.
CLAUSE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense": "free and unencumbered software released into the public domain",
    "cc_zero": "cc0|creative commons zero",
    "cc_by_nc_sa": _CC_PATTERN + _NC + _SA,
    "cc_by_nc_nd": _CC_PATTERN + _NC + _ND,
    "cc_by_nc": _CC_PATTERN + _NC,
    "cc_by_sa": _CC_PATTERN + _SA,
    "cc_by_nd": _CC_PATTERN + _ND,
    "cc_by": _CC_PATTERN
    + r"(?= \d| licen| international)|(?<=under |license )(?:the |a )?"
    + _CC_PATTERN,
    "noncommercial": "noncommercial (?:use|purposes) only|not for commercial use",
    "public_domain": "(?:is in|placed in|released into|dedicated to) the public domain",
    "reserved": "all rights reserved",
    "as_is": r"provided (?:\w+ ){0,8}?as is|without (?:any )?warrant\w*",
    "liability": r"in no event (?:\w+ ){0,40}?liable",
    "copyright": r"copyright (?:c |copyright )?\d{4}",
}
# These names are ambiguous, so they count only in sentences matching LICENCE_DECLARATION_PATTERN.
LICENCE_NAME_PATTERNS = {
    "apache_2": r"apache (?:software )?(?:license )?2(?:\.0)?",
    "mpl_2": r"(?:mozilla public license|mpl) 2\.0",
    "agpl_3": f"(?:affero general public license|agpl)(?:{_VERSION_PREFIX_PATTERN}3(?:[.]0)?)?",
    "lgpl_3": _LGPL + _VERSION_PREFIX_PATTERN + r"3(?:\.0)?",
    "lgpl_2_1": _LGPL + _VERSION_PREFIX_PATTERN + r"2\.1",
    "lgpl": _LGPL,
    "gpl_3": _GPL + _VERSION_PREFIX_PATTERN + r"3(?:\.0)?",
    "gpl_2": _GPL + _VERSION_PREFIX_PATTERN + r"2(?:\.0)?",
    "gpl": _GPL,
    "mit": "mit",
    "isc": "isc",
    "bsd_3": "bsd 3 clause|3 clause bsd|new bsd",
    "bsd_2": "bsd 2 clause|2 clause bsd|simplified bsd",
}
_ARTICLES_PATTERN = "(?:(?:the|an?|terms|of|either|both|gnu) ){0,6}"
_TAG_PATTERN = r"[<{][^ ]+"
# Replace matched text with an ID tag: <clause> or {name}. A negation shortly before "under"
# cancels the licences that follow, unless they are stated as an exception ("not ... except under").
TAGGING_RULES = (
    *(
        (rf"\b(?:{pattern})\b(?![>}}])", f"<{name}>")
        for name, pattern in CLAUSE_PATTERNS.items()
    ),
    *(
        (rf"\b(?:{pattern})\b(?![>}}])", f"{{{name}}}")
        for name, pattern in LICENCE_NAME_PATTERNS.items()
    ),
    (r"(<cc_by\w*)> (?:license )?([1-4]\.[05])\b", "$1-$2>"),
    (
        r"(?<=\d\} )(?:of the license )?or (?:at your option )?(?:any )?later\b",
        "{later}",
    ),
    (
        r"\b(?:not|never|no longer|isn t) (?:(?!except|unless|only|but|other)\w+ ){0,3}under "
        rf"{_ARTICLES_PATTERN}{_TAG_PATTERN}(?: (?:license )?n?or {_ARTICLES_PATTERN}{_TAG_PATTERN}){{0,9}}",
        "<denial>",
    ),
)
_LICENSED_UNDER_PATTERN = (
    r"\b(?:under|subject to|governed by|licensed?(?: is| identifier)?) "
)
LICENCE_DECLARATION_PATTERN = (
    _LICENSED_UNDER_PATTERN + _ARTICLES_PATTERN + r"[<{]|\} license"
)
# Detects legal wording in sentences that have no recognised ID.
LEGAL_TERMS_PATTERN = r"\b(?:licens(?:e[ds]?|ing)|copyright(?:ed)?|warrant(?:y|ies)|redistribut\w+)\b|\{[al]?gpl"

# Rules in priority order: (licence name, terms category, required sequence of consecutive IDs).
# "$1" in a name is replaced with the version captured from the sentence.
LICENCE_RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    ("BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    ("MIT", "permissive", "mit_grant mit_notice"),
    ("MIT-0", "permissive", "mit_grant as_is"),
    ("ISC", "permissive", "isc_grant as_is"),
    ("AGPL-3.0-or-later", "copyleft", "agpl_3 later"),
    ("LGPL-3.0-or-later", "copyleft", "lgpl_3 later"),
    ("LGPL-2.1-or-later", "copyleft", "lgpl_2_1 later"),
    ("GPL-3.0-or-later", "copyleft", "gpl_3 later"),
    ("GPL-2.0-or-later", "copyleft", "gpl_2 later"),
    ("AGPL-3.0", "copyleft", "agpl_3"),
    ("LGPL-3.0", "copyleft", "lgpl_3"),
    ("LGPL-2.1", "copyleft", "lgpl_2_1"),
    ("LGPL", "copyleft", "lgpl"),
    ("GPL-3.0", "copyleft", "gpl_3"),
    ("GPL-2.0", "copyleft", "gpl_2"),
    ("GPL", "copyleft", "gpl"),
    ("MPL-2.0", "copyleft", "mpl_2"),
    ("Apache-2.0", "permissive", "apache_2"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("BSD-3-Clause", "permissive", "bsd_3"),
    ("BSD-2-Clause", "permissive", "bsd_2"),
    ("CC-BY-NC-SA$1", "restricted", r"cc_by_nc_sa(-\S+)?"),
    ("CC-BY-NC-ND$1", "restricted", r"cc_by_nc_nd(-\S+)?"),
    ("CC-BY-NC$1", "restricted", r"cc_by_nc(-\S+)?"),
    ("CC-BY-ND$1", "restricted", r"cc_by_nd(-\S+)?"),
    ("CC-BY-SA$1", "copyleft", r"cc_by_sa(-\S+)?"),
    ("CC-BY$1", "permissive", r"cc_by(-\S+)?"),
    ("Noncommercial-Only", "restricted", "noncommercial"),
    ("CC0-1.0", "permissive", "cc_zero"),
    ("Unlicense", "permissive", "unlicense"),
    ("Public-Domain", "permissive", "public_domain"),
    # Open licences often start with "all rights reserved"; the licence that follows takes priority.
    ("All-Rights-Reserved", "restricted", r"reserved(?! (?:copyright )*\w+=)"),
)
TERMS_BY_STRICTNESS = ("restricted", "copyleft", "permissive")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return the ``licences``, strictest ``terms`` and ``sentence_ids`` for each row of ``docs``.

    Licences are deduplicated and listed in order of appearance. All licences in a sentence are
    reported, even if they are offered as alternatives. If none is detected, ``terms`` is
    ``unknown`` when there are legal sentences that match no rule, and ``none`` otherwise,
    including for null or empty text. Texts and sentences are never truncated.

    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    tagged_ids = concat(lit(" "), array_join("sentence_ids", " "), lit(" "))
    for name, category, id_pattern in LICENCE_RULES:
        tagged_ids = regexp_replace(
            tagged_ids, f"(?<= ){id_pattern}(?= )", f"{category}={name}"
        )
    marked_col = col("marked")
    strictest_terms = coalesce(
        *(
            when(marked_col.contains(f" {category}="), category)
            for category in TERMS_BY_STRICTNESS
        ),
        when(marked_col.rlike(r" (?!copyright |later )\S"), "unknown").otherwise(
            "none"
        ),
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .withColumn("lower", lower("text"))
        .select(
            "doc_id",
            _licence_ids_by_sentence(col("text"), col("lower")).alias("sentence_ids"),
        )
        .withColumn("marked", when(size("sentence_ids") > 0, tagged_ids).otherwise(""))
        .select(
            "doc_id",
            array_distinct(regexp_extract_all(marked_col, lit(r"=(\S+)"))).alias(
                "licences"
            ),
            strictest_terms.alias("terms"),
            "sentence_ids",
        )
    )


def _licence_ids_by_sentence(text: Column, lower_text: Column) -> Column:
    sentences = transform(
        split(text, SENTENCE_END_PATTERN), lambda sentence: lower(sentence)
    )
    tagged_sentences = transform(F.filter(sentences, _has_keyword), _tag_sentence)
    ids = flatten(transform(tagged_sentences, _extract_licence_ids))
    return when(_has_keyword(lower_text), ids).otherwise(array().cast("array<string>"))


def _has_keyword(lower_text: Column) -> Column:
    """Check for any keyword, matching its words separately to allow for line breaks."""
    conditions = (
        reduce(
            lambda a, b: a & b, (lower_text.contains(word) for word in keyword.split())
        )
        for keyword in KEYWORDS
    )
    return reduce(lambda a, b: a | b, conditions)


def _tag_sentence(sentence: Column) -> Column:
    for pattern, replacement in (*NORMALIZATION_RULES, *TAGGING_RULES):
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _extract_licence_ids(marked: Column) -> Column:
    """Extract the IDs from a tagged sentence, in order of appearance."""
    id_pattern = when(
        marked.rlike(LICENCE_DECLARATION_PATTERN), r"[<{]([^>}]+)"
    ).otherwise(r"<([^>]+)")
    fallback_ids = array_compact(
        array(when(marked.rlike(LEGAL_TERMS_PATTERN), "UNKNOWN"))
    )
    matched_ids = regexp_extract_all(marked, id_pattern)
    return when(rlike(marked, id_pattern), matched_ids).otherwise(fallback_ids)

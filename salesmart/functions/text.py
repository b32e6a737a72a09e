"""Text rules: comparison keys, trimming, label repairs and keyword classification.

Free text is compared the way the source systems compared it: ignoring case and trailing
spaces. ``text_key`` gives that comparison value; the original spelling is kept for output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import rules


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Comparison key of a text value: lower-cased with trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (tabs and other whitespace stay)."""
    return F.trim(col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def map_aliases(c: Column | str, aliases: Mapping[str, str] = rules.COUNTRY_ALIASES) -> Column:
    """Replace values whose key is listed in ``aliases``; all other values stay unchanged."""
    c = col(c)
    key = text_key(c)
    out = c
    for label in dict.fromkeys(aliases.values()):
        keys = [k for k, v in aliases.items() if v == label]
        out = F.when(key.isin(keys), F.lit(label)).otherwise(out)
    return out


def canonicalize_labels(
    c: Column | str, labels: Iterable[tuple[str, str]] = rules.PAYMENT_LABELS
) -> Column:
    """First label whose substring occurs in the value, ignoring case; else unchanged."""
    c = col(c)
    low = F.lower(c)
    labels = list(labels)
    out = c
    for needle, label in reversed(labels):
        out = F.when(low.contains(needle.lower()), F.lit(label)).otherwise(out)
    return out


def normalize_yes_no(c: Column | str, yes_keys: Iterable[str] = rules.YES_KEYS) -> Column:
    """'Yes' when the key is a yes spelling, else 'No' (NULL included)."""
    return F.when(text_key(c).isin(list(yes_keys)), F.lit("Yes")).otherwise(F.lit("No"))


def normalize_return_status(c: Column | str, negations: Iterable[str] = ()) -> Column:
    """'Returned' when the text contains 'return' in any case, else 'Not Returned'.

    By default 'Not Returned' itself contains 'return' and so becomes 'Returned'. Passing
    ``negations`` such as ``("not", "no")`` makes a value starting with one of those words
    count as not returned.
    """
    low = F.lower(col(c))
    returned = low.contains("return")
    for word in negations:
        returned = returned & ~F.ltrim(low).startswith(word.lower() + " ")
    return F.when(returned, F.lit("Returned")).otherwise(F.lit("Not Returned"))


def capitalize_first(c: Column | str) -> Column:
    """First character upper-cased, the others lower-cased, with at most one trailing space; NULL gives ''."""
    c = col(c)
    rest = F.substr(c, F.lit(2), F.length(F.rtrim(c)))
    return F.coalesce(F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(rest)), F.lit(""))


def normalize_true_false(c: Column | str, true_keys: Iterable[str] = rules.TRUE_KEYS) -> Column:
    """'True' when the trimmed lower-cased value is a true spelling, else 'False'."""
    key = F.lower(F.trim(col(c).cast("string")))
    return F.when(key.isin(list(true_keys)), F.lit("True")).otherwise(F.lit("False"))


def normalize_dashes(c: Column | str) -> Column:
    """Trim, then turn en and em dashes into '-'."""
    return F.translate(F.trim(col(c)), "–—", "--")


def keyword_rule_category(
    name: Column | str,
    keyword_rules: Iterable[tuple[str, Iterable[str]]] = rules.CATEGORY_KEYWORDS,
    whole_words: bool = False,
) -> Column:
    """Category of the first rule with a keyword inside the lower-cased name, else NULL."""
    low = F.lower(col(name))
    out = F.lit(None).cast("string")
    for category, keywords in reversed(list(keyword_rules)):
        if whole_words:
            pattern = "|".join(r"\b" + re.escape(k.strip()) + r"\b" for k in keywords)
            hit = low.rlike(pattern)
        else:
            hit = None
            for k in keywords:
                h = low.contains(k)
                hit = h if hit is None else (hit | h)
        out = F.when(hit, F.lit(category)).otherwise(out)
    return out


def classify_by_keywords(
    name: Column | str,
    existing: Column | str,
    keyword_rules: Iterable[tuple[str, Iterable[str]]] = rules.CATEGORY_KEYWORDS,
    default: str = rules.UNCATEGORIZED,
    whole_words: bool = False,
) -> Column:
    """Keep a non-blank category (trimmed); else the first matching keyword rule; else default."""
    return F.coalesce(
        blank_to_null(existing),
        keyword_rule_category(name, keyword_rules, whole_words),
        F.lit(default),
    )


def category_source(
    name: Column | str,
    existing: Column | str,
    keyword_rules: Iterable[tuple[str, Iterable[str]]] = rules.CATEGORY_KEYWORDS,
) -> Column:
    """How ``classify_by_keywords`` got its value: 'given', 'keyword' or 'default'."""
    return (
        F.when(blank_to_null(existing).isNotNull(), F.lit("given"))
        .when(keyword_rule_category(name, keyword_rules).isNotNull(), F.lit("keyword"))
        .otherwise(F.lit("default"))
    )


def keyword_rule_category_or_default(
    name: Column | str,
    keyword_rules: Iterable[tuple[str, Iterable[str]]] = rules.CATEGORY_KEYWORDS,
    default: str = rules.UNCATEGORIZED,
) -> Column:
    """The keyword rule's category for a product name, or the default when none matches."""
    return F.coalesce(keyword_rule_category(name, keyword_rules), F.lit(default))


def lookup_by_category(c: Column | str, mapping: Mapping[str, str], fallback: Column | str | None = None) -> Column:
    """Map labels (compared by key) through a small literal table; others keep ``fallback``."""
    pairs = []
    for label, value in mapping.items():
        pairs += [F.lit(label.lower().rstrip(" ")), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), text_key(c)) if pairs else F.lit(None).cast("string")
    return F.coalesce(looked_up, col(fallback)) if fallback is not None else looked_up

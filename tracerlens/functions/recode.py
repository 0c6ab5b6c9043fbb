"""Recoding expressions: allow-lists, keyword classifiers, code stripping and lookups.

Each function maps one answer column to a cleaned or derived value with
built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import codebook as cb
from ._util import any_contains, as_col, first_match
from .text import parse_number, strip


def allowlist_recode(c, allowed, other: str = cb.OTHER) -> Column:
    """The stripped answer when it is listed (case-sensitive), else ``other``; never null."""
    s = strip(c)
    return F.when(s.isin(list(allowed)), s).otherwise(F.lit(other))


def classify_employer(c) -> Column:
    """Employer class of a free-text employer answer by ordered keyword rules.

    Rules test substrings of the stripped, lower-cased text; the first that holds
    wins. The state-owned rule is vetoed by own-business words, so ``perusahaan``
    (which contains ``usaha``) can never be state-owned.
    """
    t = F.lower(strip(c))
    state_owned = (
        ~any_contains(t, cb.STATE_OWNED_VETO)
        & (any_contains(t, cb.STATE_OWNED_WORDS)
           | (t.contains("bank") & any_contains(t, cb.STATE_BANK_WORDS)))
    )
    return first_match(
        [
            (any_contains(t, cb.GOVERNMENT_WORDS), "Instansi Pemerintah"),
            (any_contains(t, cb.NONPROFIT_WORDS), "Organisasi non-profit/Lembaga Swadaya Masyarakat"),
            (state_owned, "BUMN/BUMD"),
            (any_contains(t, cb.MULTILATERAL_WORDS), "Institusi/Organisasi Multilateral"),
            (any_contains(t, cb.OWN_BUSINESS_WORDS), "Wiraswasta/perusahaan sendiri"),
            (any_contains(t, cb.PRIVATE_WORDS), "Perusahaan Swasta"),
            (t.contains("negeri") & any_contains(t, cb.PUBLIC_EDUCATION_WORDS), "Instansi Pemerintah"),
        ],
        "lainnya",
    )


def strip_code_prefix(c) -> Column:
    """Drop a leading run of digits followed by white space (``1 Lokal`` -> ``Lokal``)."""
    return F.regexp_replace(as_col(c), r"(?U)^\d+\s+", "")


def strip_digits(c) -> Column:
    """Remove every digit (a character translation, no regular expression), strip, and give
    null for text left empty."""
    s = strip(F.translate(as_col(c), "0123456789", ""))
    return F.when(s != "", s)


def code_to_label(c, labels=cb.MASTERY_LABELS) -> Column:
    """Numeric codes 1..5 (truncated toward zero) to their labels; other answers unchanged."""
    c = as_col(c)
    code = parse_number(c).try_cast("bigint")
    lookup = F.create_map(*[x for i, lab in enumerate(labels, 1) for x in (F.lit(i).cast("bigint"), F.lit(lab))])
    return F.coalesce(F.try_element_at(lookup, code), c)


def campus_of(c, rules=cb.CAMPUS_RULES, default: str = cb.MAIN_CAMPUS) -> Column:
    """Campus from the first case-sensitive place name found in the program text."""
    c = as_col(c)
    return first_match([(c.contains(k), v) for k, v in rules], F.lit(default))


def wait_band(months, labels=cb.WAIT_BANDS, unknown: str = cb.WAIT_UNKNOWN) -> Column:
    """Wait band: below 3, 3 to 6, above 6 up to 12, above 12 months; null is unknown."""
    m = as_col(months)
    lt3, b3_6, b6_12, gt12 = labels
    return (F.when(m.isNull(), unknown).when(m < 3, lt3).when(m <= 6, b3_6)
            .when(m <= 12, b6_12).otherwise(gt12))


def relabel(c, mapping) -> Column:
    """Exact-match relabelling; unmatched text is unchanged and null stays null."""
    c = as_col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def band_to_amount(c, bands=cb.INCOME_BANDS, amounts=cb.INCOME_AMOUNTS) -> Column:
    """Representative monthly amount (rupiah) of an income band, null when unlisted."""
    lookup = F.create_map(*[x for b, a in zip(bands, amounts) for x in (F.lit(b), F.lit(a).cast("bigint"))])
    return F.try_element_at(lookup, as_col(c))


def band_position(c, bands=cb.INCOME_BANDS) -> Column:
    """1-based place of the exact band text in the declared list, null when unlisted."""
    pos = F.array_position(F.array(*[F.lit(b) for b in bands]), as_col(c)).cast("int")
    return F.when(pos > 0, pos)


def normalize_province(c, fixes=cb.PROVINCE_NAME_FIXES) -> Column:
    """Upper-cased province name with known spelling fixes applied to the whole value."""
    return relabel(F.upper(as_col(c)), fixes)


def normalize_regency(c, prefixes=cb.REGENCY_PREFIXES) -> Column:
    """Regency name without one leading administrative prefix (any case), then stripped.

    There is no word boundary, so ``Kotabaru`` becomes ``baru``; the longest
    prefix that matches is the one removed.
    """
    alts = "|".join(_regex_escape(p) for p in sorted(prefixes, key=len, reverse=True))
    return strip(F.regexp_replace(as_col(c), f"(?i)^({alts})", ""))


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)

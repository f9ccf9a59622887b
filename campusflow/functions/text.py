"""Text rules as built-in column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters and digits in any script; everything
# else (spaces, '/', apostrophes, hyphens, marks) separates words.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START = r"^[\p{L}\p{N}]"


def title_case(text: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Unlike ``initcap``, which only starts a word after a space, a word starts
    after any character that is not a letter or digit, so ``and/or`` becomes
    ``And/Or`` and ``o'brien`` becomes ``O'Brien``.  Separator runs are kept
    as they are, so spacing is preserved; NULL stays NULL and '' stays ''.
    """
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 0)

    def capital(letter: Column) -> Column:
        # A few letters have a longer upper case ("ß"); they stay as they are.
        return F.when(F.length(F.upper(letter)) == 1, F.upper(letter)).otherwise(letter)

    def small(rest: Column) -> Column:
        # "İ" has a longer lower case, "i" and a dot that would end the word; it stays as it is.
        return F.replace(F.lower(rest), F.lit("i\u0307"), F.lit("\u0130"))

    cased = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(_WORD_START),
            F.concat(capital(F.substring(w, 1, 1)), small(w.substr(F.lit(2), F.length(w)))),
        ).otherwise(w),
    )
    return F.array_join(cased, "")


# Amounts at or above this absolute value do not fit the 9999999.99 mask.
MASK_LIMIT = Decimal("10000000.00")
MASK_WIDTH = 11


def money_mask(amount: Column) -> Column:
    """Fixed-width text of a money amount in the ``9999999.99`` mask style.

    Eleven characters: a minus sign for negatives, no zero before the point,
    left-padded with spaces; eleven '#' when the amount does not fit.
    """
    plain = F.regexp_replace(amount.cast("decimal(27,2)").cast("string"), r"^(-?)0\.", "$1.")
    return (
        F.when(amount.isNull(), F.lit(None).cast("string"))
        .when(F.abs(amount) >= F.lit(MASK_LIMIT), F.lit("#" * MASK_WIDTH))
        .otherwise(F.lpad(plain, MASK_WIDTH, " "))
    )


def phone_line(area: Column, number: Column, ext: Column) -> Column:
    """Area code, a space, the number, then `` Ext: `` and the extension.

    Missing parts add nothing, but the separating space always stays, so an
    all-missing phone is a single space.
    """
    return F.concat_ws(
        "", area, F.lit(" "), number, F.when(ext.isNotNull(), F.concat(F.lit(" Ext: "), ext))
    )

"""Phone, e-mail and tax-id (CPF) rules for patient contact data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import col, digits_only, materialize


def clean_phone(c: Column | str) -> Column:
    """Digits of a phone; a leading country code 55 is dropped from 12- or 13-digit numbers."""
    d = digits_only(c)
    return F.when(F.length(d).isin(12, 13) & d.startswith("55"), F.substring(d, 3, 20)).otherwise(d)


def phone_is_valid(cleaned: Column | str) -> Column:
    """A usable Brazilian phone: area code plus 8 digits, or plus 9 digits starting with 9."""
    d = col(cleaned)
    n = F.length(d)
    return F.coalesce((n == 10) | ((n == 11) & (F.substring(d, 3, 1) == "9")), F.lit(False))


EMAIL_RE = r"^[^@]+@[^@]*\.[^@]*$"


def email_tokens(c: Column | str) -> Column:
    """The trimmed, non-empty ``;``-separated addresses of a contact field."""
    return F.filter(F.transform(F.split(col(c), ";"), lambda x: F.trim(x)), lambda x: x != "")


def has_usable_email(c: Column | str) -> Column:
    """At least one address with one '@', text on both sides and a '.' after the '@'."""
    return F.coalesce(F.exists(email_tokens(c), lambda x: x.rlike(EMAIL_RE)), F.lit(False))


def cpf_digits(c: Column | str) -> Column:
    """Digits of a CPF, NULL when there are none."""
    d = digits_only(c)
    return F.when(F.length(d) > 0, d)


def _digit(number: Column, i: int) -> Column:
    # The i-th of 11 digits (1 = leftmost) of a number below 10^11, by integer arithmetic.
    return (F.floor(number / F.lit(10 ** (11 - i))) % 10).cast("int")


def _check_digit(number: Column, n: int) -> Column:
    # Weighted sum of the first n digits with weights n+1 .. 2; remainder below 2 gives 0.
    r = sum(_digit(number, i) * (n + 2 - i) for i in range(1, n + 1)) % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def with_cpf_check(df: DataFrame, digits: str, out: str) -> DataFrame:
    """Add boolean ``out``: the CPF digits in column ``digits`` are 11 digits, not all
    equal, with both mod-11 check digits right.

    The number is materialized first, so the 19 digit terms (and any later
    filter on ``out``) read one column instead of repeating the regex tests.
    """
    d = F.col(digits)
    shape = d.rlike("^[0-9]{11}$") & ~d.rlike(r"^([0-9])\1{10}$")
    n = F.col(f"_{out}_n")
    ok = (_check_digit(n, 9) == _digit(n, 10)) & (_check_digit(n, 10) == _digit(n, 11))
    return (materialize(df, f"_{out}_n", F.when(shape, d.cast("bigint")))
            .withColumn(out, F.coalesce(ok, F.lit(False))).drop(f"_{out}_n"))

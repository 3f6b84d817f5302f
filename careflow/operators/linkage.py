"""Who is the patient of a staged booking that comes without a client number?

Name, birth date and tax id are compared with the register, each on a few levels. How much a level says is learnt from the tables:
how often it occurs among pairs of the same person (by expectation maximisation over pairs that share a key) and among pairs
drawn at random. No pairs are formed but these two kinds, and both grow with the number of patients, not with its square.
"""

from __future__ import annotations

from functools import reduce
from math import prod
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import digits_only, name_key
from careflow.session import saved

TRAITS = ["nome", "nasc", "cpf"]
MISSING, DIFFERENT, SIMILAR, EQUAL = -1, 0, 1, 2
HOLDERS = 200       # a key that more register patients share says too little to look anyone up by
RANDOM_PAIRS = 4    # drawn for each staged patient
STEPS = 30
PROBABLE = 0.5


def text_date(c: str) -> Column:
    """The date in a text such as ``31/01/2025``, ``1/2/2025`` or ``2025-01-31``; null if there is none."""
    def parsed(pattern: str, year: int, month: int, day: int) -> Column:
        return F.try_make_timestamp_ntz(*(F.regexp_extract(F.trim(c), pattern, i).try_cast("int") for i in (year, month, day)), *[F.lit(0)] * 3)
    return F.coalesce(parsed(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1), parsed(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3))


def with_traits(rows: DataFrame, key: str, name: str, born: Column, tax_id: str) -> DataFrame:
    """``key`` with the traits that are compared, as text; a missing or meaningless one is empty."""
    digits = digits_only(tax_id)
    values = (name_key(name), F.date_format(born, "yyyy-MM-dd"), F.when(digits.rlike(r"^(\d)(?!\1{10})\d{10}$"), digits))
    return saved(rows.select(key, *(F.coalesce(v, F.lit("")).alias(t) for t, v in zip(TRAITS, values))), "traits")


def _keys(side: str = "") -> list[tuple[Column, list[Column]]]:
    """What two records of one person have in common even if one of the traits is missing or misspelt: for each key, whether the record has it, and its parts."""
    name, born, tax_id = (F.col(side + t) for t in TRAITS)
    year, month, day = (F.split_part(born, F.lit("-"), F.lit(i)) for i in (1, 2, 3))
    first, last = F.substring_index(name, " ", 1), F.substring_index(name, " ", -1)
    dated, named = born != "", name != ""
    return [(tax_id != "", [tax_id]), (named, [name]), (named & dated, [name, year, month]), (named & dated, [name, year, day]),
            (named & dated, [name, month, day]), (named & dated, [born, first]), (named & dated, [born, last])]


def lookup_keys(left_out: Column | None = None) -> Column:
    """A row for each key of the record, as ``chave``: its number and its parts (which hold no line breaks). ``left_out`` has a bit for each key to leave out."""
    wanted = lambda i, known: known if left_out is None else known & ~_has(left_out, i)
    texts = (F.when(wanted(i, known), F.concat_ws("\n", F.lit(str(i)), *parts)) for i, (known, parts) in enumerate(_keys()))
    return F.explode(F.array_compact(F.array(*texts))).alias("chave")


def _number(key: str = "chave") -> Column:
    return F.substring(key, 1, 1).cast("int")


def _has(bits: Column, i: int) -> Column:
    return bits.bitwiseAND(F.lit(1 << i)) != 0


def _met_before() -> Column:
    """Whether the two records of a pair also share a key with a smaller number than ``chave`` that was not left out."""
    shared = (reduce(and_, (a == b for a, b in zip(parts, others)), known & ~_has(F.col("r_comuns"), i) & (_number() > i))
              for i, ((known, parts), (_, others)) in enumerate(zip(_keys(), _keys("r_"))))
    return reduce(or_, shared)


def _levels() -> dict[str, Column]:
    def level(trait: str, similar: Column) -> Column:
        a, b = F.col(trait), F.col(f"r_{trait}")
        return F.when((a == "") | (b == ""), MISSING).when(a == b, EQUAL).when(similar, SIMILAR).otherwise(DIFFERENT)

    near = lambda t: F.levenshtein(F.col(t), F.col(f"r_{t}"), 2) >= 0
    words, other = F.split("nome", " "), F.split("r_nome", " ")
    shortened = F.least(F.size(words), F.size(other)) == F.size(F.array_intersect(words, other))
    same_parts = sum((F.split("nasc", "-")[i] == F.split("r_nasc", "-")[i]).cast("int") for i in range(3))
    return {"nome": level("nome", near("nome") | shortened), "nasc": level("nasc", same_parts == 2), "cpf": level("cpf", near("cpf"))}


def _leveled(pairs: DataFrame, *by: str) -> DataFrame:
    """How many pairs show each combination of levels (at most 64), and the smallest ``cd_pessoa`` among them."""
    return pairs.groupBy(*by, *(c.alias(f"n_{t}") for t, c in _levels().items())).agg(F.count("*").alias("n"), F.min("cd_pessoa").alias("cd_pessoa"))


def _patterns(leveled: DataFrame) -> dict[tuple[int, ...], int]:
    return {tuple(r)[:-1]: r["n"] for r in leveled.groupBy(*(f"n_{t}" for t in TRAITS)).agg(F.sum("n").alias("n")).collect()}


def _shares(counts: dict[tuple[int, ...], float]) -> list[dict[int, float]]:
    """For each trait, the share of each level among pairs in which both sides have the trait."""
    out = []
    for i in range(len(TRAITS)):
        seen = {level: 0.5 + sum(n for p, n in counts.items() if p[i] == level) for level in (DIFFERENT, SIMILAR, EQUAL)}
        out.append({level: n / sum(seen.values()) for level, n in seen.items()} | {MISSING: 1.0})
    return out


def learn_odds(candidates: dict[tuple[int, ...], int], random: dict[tuple[int, ...], int], all_pairs: int) -> tuple[float, list[dict[int, float]]]:
    """The odds that any pair is one person, and the factor by which each trait's level changes them."""
    chance = _shares(random)
    same = _shares({p: n for p, n in candidates.items() if sum(x == EQUAL for x in p) >= 2})
    prior = 1 / max(all_pairs, 2)
    for _ in range(STEPS):
        factor = [{level: s[level] / c[level] for level in s} for s, c in zip(same, chance)]
        odds = {p: prior / (1 - prior) * prod(f[x] for f, x in zip(factor, p)) for p in candidates}
        matches = {p: n * odds[p] / (1 + odds[p]) for p, n in candidates.items()}
        same, prior = _shares(matches), min(max(sum(matches.values()), 1) / max(all_pairs, 2), 0.5)
    return prior / (1 - prior), [{level: s[level] / c[level] for level in s} for s, c in zip(same, chance)]


def patient_record_linkage(staging: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per staged booking with the register patient whom its personal data most probably describe, or null.

    Register rows with the same traits are one patient, under the smallest ``cd_pessoa``. A patient is taken if more probable
    than all others together and nobody. Pairs are compared where their key brings them together, and only counted: what is passed on
    is, for each staged patient, a row per combination of levels, so it grows with the patients and not with the pairs.
    """
    bookings = with_traits(staging, "nr_sequencia", "nm_cliente", text_date("dt_nasc"), "cpf")
    register = with_traits(persons, "cd_pessoa", "nm_pessoa", F.col("dt_nascimento"), "nr_cpf")
    staged = saved(bookings.select(TRAITS).distinct().withColumn("nr_paciente", F.monotonically_increasing_id()), "staged-patients")
    known = saved(register.groupBy(TRAITS).agg(F.min("cd_pessoa").alias("cd_pessoa")), "known-patients")
    renamed = {t: f"r_{t}" for t in TRAITS}

    keys = known.select("cd_pessoa", lookup_keys())
    common = keys.groupBy("chave").count().where(F.col("count") > HOLDERS).select("chave")
    too_common = keys.join(common, "chave").groupBy("cd_pessoa").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), _number())).alias("comuns"))
    sought = known.join(too_common, "cd_pessoa", "left").withColumn("comuns", F.coalesce("comuns", F.lit(0)))
    candidates = (staged.select("*", lookup_keys())
                  .join(sought.select("*", lookup_keys(F.col("comuns"))).withColumnsRenamed(renamed | {"comuns": "r_comuns"}), "chave").where(~_met_before()))
    found = saved(_leveled(candidates, "nr_paciente"), "candidates")
    n_staged, n_known = staged.count(), known.count()
    lot = lambda *seed: F.pmod(F.xxhash64(*seed), F.lit(max(n_known // RANDOM_PAIRS, 1))).alias("lote")
    random = staged.select(*TRAITS, lot(F.lit("a"), *TRAITS)).join(known.withColumnsRenamed(renamed).select("*", lot(F.lit("b"), "cd_pessoa")), "lote")
    prior, factors = learn_odds(_patterns(found), _patterns(_leveled(random)), n_staged * n_known)

    odds = F.lit(prior)
    for trait, factor in zip(TRAITS, factors):
        odds = odds * F.element_at(F.create_map(*(F.lit(x) for pair in factor.items() for x in pair)), F.col(f"n_{trait}"))
    best = (found.select("nr_paciente", "n", "cd_pessoa", odds.alias("chance")).groupBy("nr_paciente")
            .agg(F.sum(F.col("n") * F.col("chance")).alias("todas"), F.max(F.struct("chance", -F.col("cd_pessoa"))).alias("melhor"))
            .select("nr_paciente", F.when(F.col("melhor.chance") > PROBABLE * (1 + F.col("todas")), -F.col("melhor.col2")).alias("cd_pessoa")))
    return bookings.join(staged.join(best, "nr_paciente").drop("nr_paciente"), TRAITS, "left").select("nr_sequencia", "cd_pessoa")

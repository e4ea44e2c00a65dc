"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns and checks give the base spans, which always stay. Looser
patterns propose more: e-mail and IP addresses written so that programs miss
them, IPv6 addresses, card numbers with other separators, and phone numbers
without a country code. Three labelers vote on every span, base or not: one
checks its normal form against the strict rules, one knows domain endings,
networks, card issuers and dialling codes, and one looks for cue words just
before it. Expectation-maximisation estimates from all votes how reliable each
labeler is, and from that how likely each pattern of votes is personal data. A
logistic model of the span's own shape and surroundings is trained on these
likelihoods and decides which proposed spans are added.

Votes and shapes are counted per combination in Spark; only these counts, at
most a few hundred rows, reach the driver. Extraction and the final decision
run in Spark's own functions.

Null texts count as empty; texts without findings give empty lists. Repeated
rows get equal results. Offsets are in characters, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import written

KINDS = ("email", "ip", "card", "phone")

# A match may begin right after the last one (\G) or where no longer run has begun before it.
# Possessive repeats keep the search linear on long runs of the same characters.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?: ?[\[({]at[\])}] ?| at | @ )[a-z0-9-]{1,63}+(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z0-9-]{1,63}+)++",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}|[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}|[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){1,5}::(?:[0-9a-f]{1,4})?)(?![0-9a-f:])",
    "card": r"(?<![\w./])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![./_]?\w)",
    "phone": r"(?<![\w+(./-])(?:\(0?[0-9]{2,4}\) ?|0[0-9]{1,4}[ /.-]|[2-9][0-9]{2}[.-])[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-])",
}
# Generic and country endings of domain names.
DOMAINS = (
    "com org net edu gov mil int info biz name pro io ai app dev cloud online shop site eu "
    "ar at au be bg br ca ch cl cn co cz de dk ee eg es fi fr gr hk hr hu id ie il in is it jp ke kr lt lu lv ma me "
    "mx my ng nl no nz pe ph pl pt ro rs ru sa se sg si sk th tr tw ua uk us uy ve vn za"
)
# Dialling codes of countries.
DIALLING = (
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 "
    "90 91 92 93 94 95 98 212 213 216 218 234 254 351 352 353 354 358 359 370 371 372 380 381 385 386 420 421 852 886 966 971 972"
)
# Also private, documentation and assigned IPv6 networks, card issuers' first digits, and area codes.
KNOWN = {
    "email": rf"(?i)[. \])}}]({DOMAINS.replace(' ', '|')})$",
    "ip": r"(?i)^(10|127|172|192|198|203)\b|^(2[0-9a-f]{3}|fe80|f[cd][0-9a-f]{2}):",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": rf"^(\+({DIALLING.replace(' ', '|')})|\(?0[1-9]|\(?[2-9][0-9]{{2}}\b)",
}
# Words that announce each kind in English, German, Spanish and French.
CUES = {
    "email": r"(?i)(mail|contact|write|reach|kontakt|schreib\w*|correo|contacto|courriel)\W*\w*\W*$",
    "ip": r"(?i)\b(ip|ipv6|host|server|address|from|adresse|servidor|serveur)\W*\w*\W*$",
    "card": r"(?i)(card|visa|master|credit|pay|karte|tarjeta|carte)\W*\w*\W*$",
    "phone": r"(?i)(phone|\btel|\bcall|mobile|fax|\bcell|telefon|anruf|mobil|handy|tel[eé]fono|m[oó]vil|t[eé]l)\W*\w*\W*$",
}
CONTEXT = 24
VOTES = ("valid", "known", "cue")
SHAPE = ("parted", "wordlike", "separated", "long")
# Spans handled together: lists grow within a block, so the work stays in proportion to the spans of a text.
BLOCK = 256
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column) -> Column:
    starts = lambda them: F.sequence(F.lit(1), F.greatest(F.size(them), F.lit(1)), F.lit(BLOCK))
    return _once(items, lambda them: F.transform(starts(them), lambda start: F.slice(them, start, BLOCK)))


def spans(text: str, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right, with the text just before and after each.

    The pieces between the matches give their places and surroundings.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    matches = F.arrays_zip(
        found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next")
    )
    state = lambda place, items: F.struct(place.alias("place"), items.alias("found"))

    def add(had: Column, match: Column) -> Column:
        start = had["place"] + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            match["value"].alias("value"),
            F.right(match["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(match["next"], F.lit(1)).alias("after"),
        )
        return state(end, F.concat(had["found"], F.array(span)))

    def add_block(had: Column, block: Column) -> Column:
        return F.aggregate(
            F.array(F.aggregate(block, state(had["place"], F.array().cast(_SPANS)), add)),
            had,
            lambda before, new: state(new["place"], F.concat(before["found"], F.array(new["found"]))),
        )

    start = state(F.lit(0), F.array().cast(f"array<{_SPANS}>"))
    none = F.array().cast(_SPANS)
    return F.when(F.col(text).rlike(pattern), F.flatten(F.aggregate(_blocks(matches), start, add_block)["found"])).otherwise(none)


def normal_form(kind: str, value: Column) -> Column:
    """A span as the strict rules expect it."""
    if kind == "email":
        at = F.regexp_replace(value, r"(?i) ?[\[({]at[\])}] ?| at | @ ", "@")
        return F.regexp_replace(at, r"(?i) ?[\[({]dot[\])}] ?| dot ", ".")
    return F.regexp_replace(value, r"\[\.\]", ".") if kind == "ip" else value


def passes(kind: str, value: Column) -> Column:
    """Whether a match of the base pattern is kept."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid(kind: str, value: Column) -> Column:
    """Whether the normal form of a proposed span keeps the strict rules; an IPv6 address has rules of its own."""
    normal = normal_form(kind, value)
    if kind == "email":
        return normal.rlike(f"^{BASE[kind]}$")
    return value.contains(":") | passes(kind, normal) if kind == "ip" else passes(kind, normal)


def _described(kind: str, span: Column, strict: bool) -> Column:
    """A span with its labelers' votes and its shape, each 0 or 1."""
    flags = {
        "valid": F.lit(True) if strict else F.coalesce(_valid(kind, span["value"]), F.lit(False)),
        "known": span["value"].rlike(KNOWN[kind]),
        "cue": span["before"].rlike(CUES[kind]),
        "parted": (span["before"] == "") | span["before"].rlike(r"\s$"),
        "wordlike": span["after"].rlike(r"\w"),
        "separated": span["value"].rlike(r"[ ().-]"),
        "long": F.char_length(span["value"]) > 12,
    }
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id and the arrays ``base`` and ``proposed`` of described spans; a proposed span never overlaps a base span."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select(
        "doc_id",
        *[spans("text", BASE[kind]).alias(f"_{kind}") for kind in KINDS],
        *[spans("text", PROPOSED[kind]).alias(f"_more_{kind}") for kind in PROPOSED],
    )
    describe = lambda column, kind, strict: F.transform(column, lambda s: _described(kind, s, strict))
    kept = lambda kind: F.filter(f"_{kind}", lambda s: passes(kind, s["value"]))
    base = [describe(kept(kind), kind, True) for kind in KINDS]
    more = [describe(F.col(f"_more_{kind}"), kind, False) for kind in PROPOSED]
    # Each block of base spans with the stretch of text that it covers.
    covered = F.transform(
        _blocks(F.col("base")),
        lambda block: F.struct(F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"), block.alias("spans")),
    )
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    hit = lambda blocks, s: F.exists(blocks, lambda block: meets(block, s) & F.exists(block["spans"], lambda b: meets(b, s)))
    apart = _once(covered, lambda blocks: F.filter("proposed", lambda s: ~hit(blocks, s)))
    return (
        found.select("doc_id", F.concat(*base).alias("base"), F.concat(*more).alias("proposed"))
        .select("doc_id", "base", apart.alias("proposed"))
    )


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of 0/1 votes is personal data, by expectation-maximisation.

    Each labeler has one rate of voting 1 on personal data and one on other
    spans. The start trusts the majority.
    """
    likely = np.clip(votes.mean(1), 0.1, 0.9)
    for _ in range(rounds):
        share = np.clip((likely * counts).sum() / counts.sum(), 1e-3, 1 - 1e-3)
        rates = []
        for weight in (likely * counts, (1 - likely) * counts):
            rates.append((votes.T @ weight + 1) / (weight.sum() + 2))
        yes, no = (np.prod(np.where(votes == 1, r, 1 - r), axis=1) for r in rates)
        likely = share * yes / (share * yes + (1 - share) * no)
    return likely


def logistic(shapes: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights (bias first) of a logistic model for soft labels, by gradient descent on counted rows."""
    x = np.column_stack((np.ones(len(shapes)), shapes))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-x @ weights)) - likely) * counts / counts.sum()
        weights -= 2.0 * (x.T @ wrong + 1e-3 * weights)
    return weights


def span_model(found: DataFrame) -> dict[str, float] | None:
    """Weights of the final classifier by feature, or None without any span."""
    features = [*(f"is_{kind}" for kind in KINDS), *VOTES[1:], *SHAPE]
    rows = (
        found.select(F.inline(F.concat("base", "proposed")))
        .groupBy("kind", *VOTES, *SHAPE)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    if not rows:
        return None
    counts = np.array([r["n"] for r in rows], float)
    votes = np.array([[r[name] for name in VOTES] for r in rows])
    is_kind = np.array([[r["kind"] == i for i in range(len(KINDS))] for r in rows])
    shapes = np.array([[r[name] for name in (*VOTES[1:], *SHAPE)] for r in rows])
    weights = logistic(np.hstack((is_kind, shapes)).astype(float), reliabilities(votes, counts), counts)
    return dict(zip(["bias", *features], map(float, weights), strict=True))


def with_spans(docs: DataFrame) -> DataFrame:
    """doc_id, the ``base`` spans and ``spans``, which adds the proposed ones that the classifier accepts."""
    found = written(candidates(docs), "personal-data")
    model = span_model(found)
    if model is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))

    def accepted(span: Column) -> Column:
        score = F.lit(model["bias"])
        for i, kind in enumerate(KINDS):
            score += F.when(span["kind"] == i, model[f"is_{kind}"]).otherwise(0.0)
        for name in (*VOTES[1:], *SHAPE):
            score += span[name] * model[name]
        return score >= 0

    return found.select("doc_id", "base", F.array_sort(F.concat("base", F.filter("proposed", accepted))).alias("spans"))


def _listed(spans_of: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans_of, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def personal_data_table(docs: DataFrame) -> DataFrame:
    """doc_id, counts of base spans per kind, base_sha256 and all spans as ``kind:start:end`` of every document."""
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return with_spans(docs).select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )

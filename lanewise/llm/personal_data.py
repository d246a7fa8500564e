"""Detect and redact personal data (PII), along with co-occurring terms that could re-identify it.

This follows the C-sanitised model (Sánchez and Batet, 2016). An entity mentioned in n of N documents
has an information content of log(N / n), and the amount a term discloses is its pointwise mutual
information with the entity. Both are computed over the whole corpus using only SQL functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm import spans
from lanewise.llm.expressions import let, extract_matches, text_or_empty
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.operators.lookups import join_lookup
from lanewise.session import defaults
from lanewise.sources.storage import released_stashes

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# The lookbehinds and possessive quantifiers don't affect matches. They limit backtracking and stack use on very long runs.
PATTERNS = {
    "email": rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"

_FINDINGS_TYPE = "array<struct<start:int,end:int,kind:string,substitute:string>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def find_identifiers(text: Column) -> Column:
    """Return the spans of email addresses, IP addresses, card numbers and phone numbers, sorted by start offset."""

    def find_candidates(kind: str, required_substring: str = "") -> Column:
        return spans.find_spans(
            F.when(text.contains(required_substring), text).otherwise(""),
            kind,
            PATTERNS[kind],
        )

    identifier_spans = F.concat(
        find_candidates("email", "@"),
        F.filter(find_candidates("ip"), lambda span: _is_ip_address(span.value)),
        F.filter(find_candidates("card"), lambda span: _is_card_number(span.value)),
        F.filter(
            find_candidates("phone", "+"),
            lambda span: F.length(_extract_digits(span.value)).between(8, 15),
        ),
    )
    return F.sort_array(identifier_spans)


def abbreviate(term: Column) -> Column:
    """Apply the default generalisation: the first two characters plus `*`, similar to initials or a postcode district."""
    return F.concat(F.left(term, F.lit(2)), F.lit("*"))


def _with_generalisations(
    terms: Column, generalise: Callable[[Column], Column]
) -> Column:
    return let(
        F.array_distinct(terms),
        lambda distinct_terms: F.array_union(
            distinct_terms, F.transform(distinct_terms, lambda t: generalise(t))
        ),
    )


def _extract_terms(text: Column, generalise: Callable[[Column], Column]) -> Column:
    """Return the distinct terms of a text and their generalisations."""
    return _with_generalisations(
        F.transform(
            F.array_distinct(extract_matches(text, TERM_PATTERN)),
            lambda term: F.lower(term),
        ),
        generalise,
    )


def _entity_mentions(pii_df: DataFrame) -> DataFrame:
    """Return (row_no, entity, with_entity): each row's entities and the number of rows that mention them.

    Entities that occur in exactly the same rows score the same against every term, so only one
    representative is kept. A long list of addresses then produces no more pairs than a single address.
    """

    def hash_entity(span: Column) -> Column:
        normalised_value = F.when(
            span.kind.isin("card", "phone"), _extract_digits(span.value)
        ).otherwise(F.lower(span.value))
        return F.unhex(F.md5(F.concat(span.kind, normalised_value)))

    distinct_entities = F.array_distinct(F.transform("found", hash_entity))
    mentions_df = checkpoint_and_free_shuffle(
        pii_df.select("row_no", F.explode(distinct_entities).alias("entity")),
        "entities",
    )
    # To limit collisions, 64-bit hashes are compared only between row sets with the same size and first row.
    row_sets_df = mentions_df.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.min("row_no").alias("first"),
        F.bit_xor(F.xxhash64("row_no")).alias("hash"),
    )
    representatives_df = row_sets_df.groupBy("with_entity", "first", "hash").agg(
        F.min("entity").alias("entity")
    )
    return join_lookup(
        mentions_df,
        checkpoint_and_free_shuffle(
            representatives_df.select("entity", "with_entity"), "leaders"
        ),
        ["entity"],
        "row_no",
        "inner",
    )


def _entity_term_pairs(
    scanned_df: DataFrame, pii_df: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Join `_entity_mentions` to each non-identifier `term` in the same row, with its document frequency as `with_term`."""
    text = F.col("row.text")
    term = F.explode("terms").alias("term")
    context_terms_df = checkpoint_and_free_shuffle(
        pii_df.select(
            "row_no",
            _extract_terms(spans.mask_spans(text, F.col("found")), generalise).alias(
                "terms"
            ),
        ),
        "terms",
    )
    clean_terms_df = scanned_df.filter(F.size("found") == 0).select(
        F.explode(_extract_terms(text, generalise))
    )
    term_counts_df = checkpoint_and_free_shuffle(
        context_terms_df.select(term)
        .union(clean_terms_df)
        .groupBy("term")
        .agg(F.count("*").alias("with_term")),
        "frequencies",
    )
    mentions_df = checkpoint_and_free_shuffle(_entity_mentions(pii_df), "mentions")
    # The counts are materialised, so Spark can split a skewed term across many tasks.
    return (
        mentions_df.join(context_terms_df, "row_no")
        .select(*mentions_df.columns, term)
        .join(term_counts_df, "term")
    )


def _revealing_terms(
    pairs_df: DataFrame, num_docs: int, max_disclosure: float
) -> DataFrame:
    """Return (row_no, term) for terms that disclose at least `max_disclosure` of an entity's information in that row."""

    def reaches_disclosure_limit(cooccurrence_count: Column) -> Column:
        information_content = F.log(num_docs / F.col("with_entity"))
        return (
            F.try_divide(
                information_content + F.log(cooccurrence_count / F.col("with_term")),
                information_content,
            )
            >= max_disclosure
        )

    # Co-occurrence is bounded by the smaller document frequency. Prune pairs that are safe even at that bound.
    candidates_df = checkpoint_and_free_shuffle(
        pairs_df.filter(reaches_disclosure_limit(F.least("with_term", "with_entity"))),
        "pairs",
    )
    cooccurrences_df = candidates_df.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(F.count("*").alias("together"))
    revealing_pairs_df = checkpoint_and_free_shuffle(
        cooccurrences_df.filter(reaches_disclosure_limit(F.col("together"))).select(
            "entity", "term"
        ),
        "revealing-pairs",
    )
    return (
        candidates_df.join(revealing_pairs_df, ["entity", "term"])
        .select("row_no", "term")
        .distinct()
    )


def _revealing_spans(
    pii_df: DataFrame,
    revealing_terms_df: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Collect the spans of all occurrences of each row's revealing terms into `added`."""
    revealing_terms_df = revealing_terms_df.repartition("row_no")
    affected_df = pii_df.repartition("row_no").join(
        revealing_terms_df.select("row_no").distinct(), "row_no"
    )
    term_spans = let(
        spans.mask_spans(F.col("row.text"), F.col("found")),
        lambda masked_text: spans.find_spans(masked_text, "term", TERM_PATTERN),
    )
    occurrences_df = affected_df.select("row_no", F.inline(term_spans)).withColumn(
        "term", F.lower("value")
    )
    matches_df = occurrences_df.join(revealing_terms_df, ["row_no", "term"]).withColumn(
        "broader", generalise(F.col("term"))
    )
    unsafe_terms_df = revealing_terms_df.select(
        "row_no", F.col("term").alias("broader"), F.lit(True).alias("unsafe")
    )
    substitute = F.coalesce(
        F.when(F.col("unsafe").isNull(), F.col("broader")), F.lit("[TERM]")
    )
    finding = F.struct("start", "end", "kind", substitute.alias("substitute"))
    flagged_df = matches_df.join(unsafe_terms_df, ["row_no", "broader"], "left")
    return flagged_df.groupBy("row_no").agg(F.collect_list(finding).alias("added"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.8,
    generalise: Callable[[Column], Column] = abbreviate,
) -> DataFrame:
    """Redact personal data, adding or overwriting the `findings` and `sanitised` columns of `docs`.

    The protected entities are those detected by `find_identifiers`, and each is replaced with its kind in
    brackets. A term co-occurs with an entity when a document contains both, at any distance; one document
    is enough. A term that discloses at least `max_disclosure` of the entity's information content is
    replaced in every document that mentions the entity: with its generalisation if that reveals none of
    the document's entities, otherwise with [TERM]. `findings` lists (start, end, kind, substitute) sorted
    by start offset, using the kind `term` for these replacements.

    A null text has no findings and stays null. Duplicate rows are all returned, and each counts as a
    document. An entity mentioned in every document has no information to disclose. Empty input produces
    empty output. Texts without an identifier are neither changed nor shuffled.
    """
    docs = docs.drop("findings", "sanitised")
    scanned_df = docs.select(
        F.struct("*").alias("row"), find_identifiers(text_or_empty()).alias("found")
    )
    pii_df = checkpoint_and_free_shuffle(
        scanned_df.filter(F.size("found") > 0).withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "marked",
    )
    with released_stashes(docs.sparkSession):
        pairs_df = _entity_term_pairs(scanned_df, pii_df, generalise)
        revealing_terms_df = checkpoint_and_free_shuffle(
            _revealing_terms(pairs_df, docs.count(), max_disclosure), "revealing"
        )
        # Texts and their revealing terms are co-partitioned by row, which avoids shuffling individual occurrences.
        with defaults(
            docs.sparkSession,
            {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
        ):
            term_findings_df = checkpoint_and_free_shuffle(
                _revealing_spans(pii_df, revealing_terms_df, generalise),
                "revealing-spans",
                keep=True,
            )

    def redact_span(span: Column) -> Column:
        return span.dropFields("value").withField(
            "substitute", F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        )

    empty_findings = F.array().cast(_FINDINGS_TYPE)
    findings = F.sort_array(
        F.concat(F.transform("found", redact_span), F.coalesce("added", empty_findings))
    )
    findings_df = (
        pii_df.join(term_findings_df, "row_no", "left")
        .withColumn("findings", findings)
        .select("row.*", "findings")
    )
    sanitised_text = spans.replace(
        F.col("text"), F.col("findings"), lambda span: span.substitute
    )
    clean_df = (
        scanned_df.filter(F.size("found") == 0)
        .select("row.*")
        .select("*", empty_findings, "text")
    )
    return findings_df.withColumn("sanitised", sanitised_text).union(clean_df)

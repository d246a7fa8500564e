"""Detect credentials in text, using distinct owner counts to tell them apart from widely copied examples.

A key from a tutorial appears under many unrelated owners, while a leaked key appears only under its own.
Only hashes of the candidates are counted, and only SQL functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm import spans
from lanewise.llm.expressions import let, text_or_empty
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.operators.lookups import join_lookup

_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_TOKEN_CHARACTER = "[A-Za-z0-9+_-]"

PATTERNS = {
    "assign": _ASSIGNMENT + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "opaque": _TOKEN_CHARACTER + "{20,}",
}
# These kinds are reported regardless of verdict. An opaque token is reported only if it is live.
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 12

# Words and character sequences commonly used in place of a real credential.
PLACEHOLDER = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|0{8}|12345678"

_SECRETS_TYPE = "array<struct<start:int,end:int,kind:string,value_start:int,repositories:long,owners:long,verdict:string>>"


def _looks_random(token: Column) -> Column:
    """Check whether a token switches often between digits, uppercase and lowercase, unlike names and words."""
    n_runs = F.regexp_count(token, F.lit("[0-9]+|[A-Z]+|[a-z]+"))
    return (F.regexp_count(token, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) >= 3) & (
        3 * n_runs >= F.length(token)
    )


def find_candidate_secrets(text: Column) -> Column:
    """Return spans matching PATTERNS, sorted by start. An assignment's span includes its name; its value does not."""
    spans_by_kind = {
        kind: spans.find_spans(text, kind, pattern)
        for kind, pattern in PATTERNS.items()
    }
    assignments = F.transform(
        spans_by_kind["assign"],
        lambda span: span.withField(
            "value", F.regexp_replace(span.value, "^" + _ASSIGNMENT, "")
        ),
    )
    spans_by_kind["assign"] = F.filter(
        assignments, lambda span: F.length(span.value) >= MIN_ASSIGNED_LENGTH
    )
    spans_by_kind["opaque"] = F.filter(
        spans_by_kind["opaque"], lambda span: _looks_random(span.value)
    )

    def drop_covered_tokens(sorted_spans: Column) -> Column:
        return let(
            spans.running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (span.kind != "opaque")
                | (span.end > F.get(max_ends, i)),
            ),
        )

    return let(F.sort_array(F.concat(*spans_by_kind.values())), drop_covered_tokens)


def count_repositories_and_owners(occurrences_df: DataFrame) -> DataFrame:
    """Count distinct `repositories` and `owners` per digest in (digest, owner, repository) rows, including null."""
    owner_counts_df = (
        occurrences_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return owner_counts_df.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Add `secrets` and `redacted` columns to `docs`, replacing any existing columns with those names.

    `secrets` lists (start, end, kind, value_start, repositories, owners, verdict), sorted by start. The verdict
    is `example` for a value seen under at least `min_example_owners` owners and `min_example_repositories`
    repositories, `placeholder` for one that matches PLACEHOLDER, and otherwise `live`. `redacted` is
    the text with each live value replaced by [SECRET].

    A null text has no secrets and stays null. Null counts as one owner or repository. Duplicate rows are
    all returned but counted once, and empty input gives empty output. Texts without a candidate are never shuffled.
    """
    docs = docs.drop("secrets", "redacted")
    scanned_df = docs.select(
        F.struct("*").alias("row"),
        find_candidate_secrets(text_or_empty()).alias("found"),
    )
    flagged_df = scanned_df.filter(F.size("found") > 0).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    flagged_df = checkpoint_and_free_shuffle(flagged_df, "suspects")
    row, value = F.col("row"), F.col("value")

    occurrences_df = flagged_df.select(
        "row_no",
        row[owner].alias("owner"),
        row[repository].alias("repository"),
        F.inline("found"),
    ).withColumns(
        {
            "digest": F.unhex(F.sha2(value, 256)),
            "value_start": F.col("end") - F.length(value),
            "made_up": value.rlike(PLACEHOLDER),
        }
    )
    with_counts_df = join_lookup(
        occurrences_df.drop("value"),
        checkpoint_and_free_shuffle(
            count_repositories_and_owners(occurrences_df), "ownership"
        ),
        ["digest"],
        "row_no",
    )
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("made_up"), "placeholder")
        .otherwise("live")
    )
    secret_struct = F.struct(
        "start",
        "end",
        "kind",
        "value_start",
        "repositories",
        "owners",
        verdict.alias("verdict"),
    )
    classified_df = with_counts_df.groupBy("row_no").agg(
        F.sort_array(F.collect_list(secret_struct)).alias("secrets")
    )

    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    value_spans = F.sort_array(
        F.transform(
            live_secrets,
            lambda secret: F.struct(
                secret.value_start.alias("start"), secret.end.alias("end")
            ),
        )
    )
    redacted = let(
        value_spans,
        lambda sorted_spans: spans.replace(
            F.col("text"), sorted_spans, lambda _: F.lit("[SECRET]")
        ),
    )
    clean_df = (
        scanned_df.filter(F.size("found") == 0)
        .select("row.*")
        .select("*", F.array().cast(_SECRETS_TYPE), "text")
    )
    return (
        flagged_df.join(classified_df, "row_no")
        .select("row.*", "secrets")
        .withColumn("redacted", redacted)
        .union(clean_df)
    )

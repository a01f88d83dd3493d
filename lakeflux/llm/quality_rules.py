"""Rule-based quality filtering backed by a persisted table of rule results (the ledger).

The text is scanned once, and each document's metrics are stored with a bitmask of failed rules. Applying a
policy or measuring each rule's impact then needs only bitwise operations on that narrow table.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.llm.batches import Batches, split_batches_by_bytes
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.text_stats import BATCH_BYTES, MEASUREMENTS, measure

MAX_RULES = 63

# A small default blocklist of insults.
BLOCKED_WORDS = (
    "clown",
    "disgusting",
    "idiot",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over `text_stats.MEASUREMENTS` that is true when a document fails. Null counts as a pass."""

    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rejection rules. Published versions are immutable; add a new version to change the rules."""

    version: int
    rules: tuple[str, ...]


RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    Rule("many_symbols", "4 * n_symbols > n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(
        "shouting", "100 * n_capitals > 60 * n_letters OR 2 * n_exclamations > n_words"
    ),
    Rule(
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    ),
    Rule(
        "one_word_dominates",
        "top_word_count >= 10 AND 100 * top_word_count > 30 * n_words",
    ),
    Rule("abusive", "n_blocked_words >= 2"),
    # Require a minimum density: suspect words also have harmless uses, so any long text contains a few.
    Rule(
        "suspect_vocabulary",
        "n_suspect_words >= 2 AND 100 * n_suspect_words >= n_words",
    ),
)

BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
FULL_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "repeated_lines",
        "one_word_dominates",
        "abusive",
    ),
)
MULTILINGUAL_POLICY = Policy(3, (*FULL_POLICY.rules, "suspect_vocabulary"))


def _measure_batches(
    blocked_words: Collection[str], suspect_words: Collection[str], docs: Batches
) -> Batches:
    for batch in split_batches_by_bytes(docs, "text", BATCH_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **measure(batch["text"], blocked_words, suspect_words),
            }
        )


class Ledger:
    """A persisted table of `doc_id`, text metrics and a `failures` bitmask whose column metadata maps bits to rules."""

    def __init__(self, spark: SparkSession, location: str):
        self.rows = spark.read.parquet(storage.escape_glob(location))
        self.rule_names: list[str] = self.rows.schema["failures"].metadata["rules"]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str,
        rules: Sequence[Rule] = RULES,
        blocked_words: Collection[str] = BLOCKED_WORDS,
        suspect_words: Collection[str] = (),
    ) -> "Ledger":
        """Evaluate every rule once per row, with no shuffle, and write the ledger to a new folder.

        All metrics are 0 for null or empty text, and long texts are not truncated. Rows with null or duplicate
        ids each get an entry, other columns are ignored, and empty input produces an empty ledger.

        Args:
            blocked_words: words considered abusive in any context.
            suspect_words: words considered abusive only at high density, such as those from `find_suspect_words`.
        """
        rule_names = [rule.name for rule in rules]
        if len(set(rule_names)) < len(rule_names) or len(rule_names) > MAX_RULES:
            raise ValueError(
                f"A ledger takes up to {MAX_RULES} rules with different names."
            )
        schema = ", ".join(f"{name} bigint" for name in ["doc_id", *MEASUREMENTS])
        measure_fn = partial(
            _measure_batches, tuple(blocked_words), tuple(suspect_words)
        )
        metrics_df = docs.select(doc_id(), sanitized_text()).mapInArrow(
            measure_fn, schema
        )
        failures = F.lit(0).cast("bigint")
        for bit, rule in enumerate(rules):
            failures = failures.bitwiseOR(
                F.when(F.expr(rule.fails_if), 1 << bit).otherwise(0)
            )
        rule_metadata = {
            "rules": rule_names,
            "conditions": [rule.fails_if for rule in rules],
        }
        metrics_df.select(
            "*", failures.alias("failures", metadata=rule_metadata)
        ).write.parquet(location)
        return cls(docs.sparkSession, location)

    def mask(self, rules: Collection[str]) -> int:
        """Return the bitmask for the given rule names.

        Raises:
            ValueError: if any of the rules is not in the ledger.
        """
        if unknown_rules := set(rules) - set(self.rule_names):
            raise ValueError(
                f"The ledger has no rule named {', '.join(sorted(unknown_rules))}."
            )
        return sum(
            1 << bit for bit, name in enumerate(self.rule_names) if name in rules
        )

    def fails(self, policy: Policy) -> Column:
        """Return a predicate that is true for ledger rows rejected by the policy."""
        return self._failures(policy) != 0

    def apply(self, policy: Policy) -> DataFrame:
        """Return the ledger with `policy_version`, `kept` and `failed_rules` (rule names) columns for the policy."""
        failed_rules = [
            F.when(F.col("failures").bitwiseAND(self.mask([name])) != 0, name)
            for name in policy.rules
        ]
        return self.rows.withColumns(
            {
                "policy_version": F.lit(policy.version),
                "kept": ~self.fails(policy),
                "failed_rules": F.array_compact(F.array(*failed_rules)).cast(
                    "array<string>"
                ),
            }
        )

    def ablations(self, policy: Policy) -> DataFrame:
        """For each `rule`, count the documents that fail it and the documents and words recovered by removing it.

        The ledger is pre-aggregated to one row per failure bitmask.
        """
        mask_counts_df = self.rows.groupBy(
            self._failures(policy).alias("failures")
        ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))

        def sum_if(col_name: str, condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))

        def ablate_rule(rule: str) -> Column:
            rule_mask = self.mask([rule])
            return F.struct(
                F.lit(rule).alias("rule"),
                sum_if("documents", F.col("failures").bitwiseAND(rule_mask) != 0).alias(
                    "documents_failed"
                ),
                sum_if("documents", F.col("failures") == rule_mask).alias(
                    "documents_regained"
                ),
                sum_if("words", F.col("failures") == rule_mask).alias("words_regained"),
            )

        return mask_counts_df.agg(
            F.array(*map(ablate_rule, policy.rules)).alias("effects")
        ).select(F.inline("effects"))

    def compare(self, old: Policy, new: Policy) -> DataFrame:
        """Count the `documents` and `words` for each combination of `kept_before` and `kept_after`."""
        by_outcome = self.rows.groupBy(
            (~self.fails(old)).alias("kept_before"),
            (~self.fails(new)).alias("kept_after"),
        )
        return by_outcome.agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )

    def _failures(self, policy: Policy) -> Column:
        return F.col("failures").bitwiseAND(self.mask(policy.rules))

"""Free-text classification using prioritized substring rules."""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caremart.functions.text import is_blank
from caremart.sources.frames import collect_bounded
from caremart.sources.scratch import materialize

MAX_RULES = 5_000
# Evaluating up to this many rules on every row is cheaper than computing the distinct values first.
SMALL_RULE_SET_THRESHOLD = 32
UNMATCHED = "OTHER"

_WILDCARDS = {"%": ".*", "_": "."}
_TOKEN = re.compile(r"\\.|.", re.DOTALL)


class TextRules:
    """Compile a rule table (``priority``, ``match_text`` and a label column) into a column expression.

    A rule matches if its pattern occurs anywhere in the lowercased value. As in SQL LIKE, ``%`` matches
    any sequence of characters, ``_`` matches one character, and a backslash escapes the next one. With
    ``fold_case`` the pattern is lowercased too; without it, a pattern with uppercase letters never matches.

    Small rule sets are inlined in the query plan, so classification needs no join or shuffle.
    Large rule sets are evaluated once per distinct value, and the labels are joined back.
    """

    def __init__(self, rules: DataFrame, label: str, fold_case: bool):
        self._table = rules
        self._label = label
        self._fold_case = fold_case

    @cached_property
    def rules(self) -> list[Row]:
        """The rules as (``priority``, ``text``, ``label``) rows, in order of precedence."""
        text_expr = "lower(match_text)" if self._fold_case else "match_text"
        rules_df = self._table.selectExpr(
            "priority", f"{text_expr} AS text", f"`{self._label}` AS label"
        )
        return sorted(collect_bounded(rules_df, MAX_RULES, f"rules for {self._label}"))

    @property
    def labels(self) -> list[str]:
        """All possible labels, including ``UNMATCHED``."""
        return sorted({UNMATCHED, *(rule.label for rule in self.rules)})

    def classify(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        default: str | None = UNMATCHED,
    ) -> DataFrame:
        """Add the first matching rule's label: ``default`` if none matches, null for a null or blank value."""
        lowered = F.col("_lowered")
        matches = (
            F.when(_contains_pattern(rule.text, lowered), rule.label)
            for rule in self.rules
        )
        label = F.when(
            lowered.isNotNull(), F.coalesce(*matches, F.lit(default).cast("string"))
        )

        def with_label(values_df: DataFrame) -> DataFrame:
            return (
                _with_lowercase(values_df, column)
                .withColumn(output_col, label)
                .drop("_lowered")
            )

        if len(self.rules) <= SMALL_RULE_SET_THRESHOLD:
            return with_label(df)
        labels_df = materialize(
            with_label(df.select(column).distinct())
        ).withColumnRenamed(column, "_value")
        return (
            df.drop(output_col)
            .join(labels_df, F.col(column) == F.col("_value"), "left")
            .drop("_value")
        )

    def explain(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Run ``classify``, also adding the applied rule's ``rule_priority`` and the ``rules_matched`` count."""
        matches = (
            F.when(_contains_pattern(rule.text, F.col("_lowered")), rule.priority)
            for rule in self.rules
        )
        priorities = F.array_compact(F.array(*matches).cast("array<bigint>"))
        diagnostics = {
            "rule_priority": F.get(priorities, 0),
            "rules_matched": F.size(priorities).cast("bigint"),
        }
        classified_df = self.classify(df, column, output_col)
        return (
            _with_lowercase(classified_df, column)
            .withColumns(diagnostics)
            .drop("_lowered")
        )


def _with_lowercase(df: DataFrame, column: str) -> DataFrame:
    """Lowercase the column in a separate projection, so it is computed once rather than once per rule."""
    return df.withColumn("_lowered", F.when(~is_blank(F.col(column)), F.lower(column)))


def _contains_pattern(pattern: str, value: Column) -> Column:
    tokens = _TOKEN.findall(pattern)
    if _WILDCARDS.keys().isdisjoint(tokens):
        return value.contains("".join(token[-1] for token in tokens))
    return value.rlike(
        "(?s)"
        + "".join(_WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens)
    )

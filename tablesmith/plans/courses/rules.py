"""Target tables for course changes and validation rules for inserts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Each target's columns (all required) and primary key.
COLUMNS = {
    "author": ("aid", "author_name", "email", "affiliation"),
    "module": ("module_number", "title", "length_min"),
    "link": ("aid", "module_number"),
}
KEYS = {
    "author": ("aid",),
    "module": ("module_number",),
    "link": ("aid", "module_number"),
}
PARENTS = {"author": "aid", "module": "module_number"}
# Column used to look up each target's existing rows during validation.
LOOKUP_KEYS = {**PARENTS, "link": "module_number"}

# Sentinel SQL literal that sorts existing rows before every change_id.
MIN_CHANGE_ID = f"{-(2**63)}L"


@dataclass(frozen=True)
class Rules:
    """Allowed affiliations, email LIKE pattern and maximum authors per module; ``None`` disables a rule."""

    affiliations: tuple[str, ...] = ("PT", "FT", "Contract")
    email_pattern: str | None = "%_@__%.__%"
    author_cap: int | None = 5

    def bad_email(self) -> Column:
        """True for an author whose email is non-null and does not match the pattern."""
        return (
            (col("target") == "author") & ~col("email").like(self.email_pattern or "%")
        ).eqNullSafe(True)

    def unknown_affiliation(self) -> Column:
        """True for an author whose affiliation is non-null and not an allowed value."""
        return (
            (col("target") == "author") & ~col("affiliation").isin(*self.affiliations)
        ).eqNullSafe(True)

    def screen(self, changes: DataFrame) -> DataFrame:
        """Add row-level validation flags; ``sound`` marks an insert that passes all of these checks."""
        null_checks = (
            f"WHEN '{target}' THEN {' OR '.join(f'{c} IS NULL' for c in columns)}"
            for target, columns in COLUMNS.items()
        )
        error_flags = {
            "bad_email": self.bad_email(),
            "missing_value": expr(
                f"CASE target {' '.join(null_checks)} ELSE FALSE END"
            ),
            "unknown_affiliation": self.unknown_affiliation(),
        }
        return changes.withColumns(error_flags).withColumn(
            "sound", is_insert() & ~expr(" OR ".join(error_flags))
        )

    def outline(self, changes: DataFrame) -> DataFrame:
        """Project changes to their ids, keys and validation flags to avoid shuffling text columns."""
        error_columns = ("bad_email", "missing_value", "unknown_affiliation")
        return self.screen(changes).select(
            "change_id", "action", "target", *KEYS["link"], *error_columns, "sound"
        )


ALL_RULES = Rules()
KEYS_ONLY = Rules(email_pattern=None, author_cap=None)


def is_insert() -> Column:
    """True for an insert into one of the three targets."""
    return (col("action") == "insert") & col("target").isin(*COLUMNS)


def select_keyed_changes(
    changes: DataFrame, action: str, target: str, *columns: str
) -> DataFrame:
    """Select distinct ``change_id``, key and ``columns`` for one action and target, dropping rows with null keys."""
    filtered = changes.filter(f"action = '{action}' AND target = '{target}'").dropna(
        subset=list(KEYS[target])
    )
    return filtered.select("change_id", *KEYS[target], *columns).distinct()

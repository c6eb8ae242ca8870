"""Set-based validation of inserts, equivalent to applying them sequentially.

Without deletes, every condition that an insert depends on is monotonic: a key exists from its first valid
insert onward, and a module stays full once it reaches the author cap. The point at which each condition becomes
true is therefore a minimum over change ids, and an insert is validated by comparing its own id with those minimums.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablesmith.operators.joins import lookup_salting_nulls, semi_join
from tablesmith.operators.selection import top_k_per_key
from tablesmith.plans.courses.rules import MIN_CHANGE_ID, KEYS, PARENTS, Rules
from tablesmith.sources.scratch import materialize

_HAS_PARENTS = (
    "target = 'link' AND author_since < change_id AND module_since < change_id"
)
_REJECTION_REASON = f"""CASE
    WHEN bad_email THEN 'bad_email'
    WHEN target = 'link' AND full_since < change_id THEN 'module_full'
    WHEN missing_value THEN 'missing_value'
    WHEN CASE target WHEN 'author' THEN author_since WHEN 'module' THEN module_since ELSE link_since END < change_id
        THEN 'duplicate_key'
    WHEN unknown_affiliation OR (target = 'link' AND ({_HAS_PARENTS}) IS NOT TRUE) THEN 'unknown_reference'
END"""


def validate_inserts(
    inserts: DataFrame, existing: Mapping[str, DataFrame], rules: Rules
) -> DataFrame:
    """Return ``(change_id, reason)`` for each insert, with its first rejection reason or null if accepted.

    ``inserts`` is the deduplicated output of ``Rules.outline`` and is read several times.
    ``existing`` maps each target to its rows before the first insert.
    """

    def get_first_change_ids(
        target: str, candidates: DataFrame, join_key: str
    ) -> DataFrame:
        key = KEYS[target]
        existing_keys = semi_join(existing[target], inserts, [join_key]).selectExpr(
            *key, MIN_CHANGE_ID
        )
        all_keys = candidates.select(*key, "change_id").union(existing_keys)
        return all_keys.groupBy(*key).agg(F.min("change_id").alias(f"{target}_since"))

    enriched = inserts.drop("action", "sound")
    for parent, key in PARENTS.items():
        first_change_ids = get_first_change_ids(
            parent, inserts.filter(f"sound AND target = '{parent}'"), key
        )
        enriched = lookup_salting_nulls(enriched, first_change_ids, [key], "change_id")
    enriched = materialize(enriched)

    links = get_first_change_ids("link", enriched.filter(_HAS_PARENTS), "module_number")
    enriched = lookup_salting_nulls(enriched, links, KEYS["link"], "change_id")
    if rules.author_cap is None:
        enriched = enriched.withColumn("full_since", lit(None))
    else:
        ranked_links = top_k_per_key(
            links, ["module_number"], ["link_since"], rules.author_cap, "place"
        )
        full_modules = ranked_links.filter(f"place = {rules.author_cap}").selectExpr(
            "module_number", "link_since AS full_since"
        )
        enriched = lookup_salting_nulls(
            enriched, full_modules, ["module_number"], "change_id"
        )
    return enriched.selectExpr("change_id", f"{_REJECTION_REASON} AS reason")

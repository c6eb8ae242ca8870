"""Reference models that apply course changes and price corrections sequentially."""

import re
from collections import defaultdict

REQUIRED_COLUMNS = {
    "author": ("aid", "author_name", "email", "affiliation"),
    "module": ("module_number", "title", "length_min"),
    "link": ("aid", "module_number"),
}


def deduplicate_and_sort(rows, id_column):
    return [row for _, row in sorted({row[id_column]: row for row in rows}.items())]


def inserts(changes):
    return [
        row
        for row in deduplicate_and_sort(changes, "change_id")
        if row["action"] == "insert" and row["target"] in REQUIRED_COLUMNS
    ]


def get_change_key(change):
    return tuple(
        change[column] if column in REQUIRED_COLUMNS[change["target"]] else None
        for column in REQUIRED_COLUMNS["link"]
    )


class CourseModel:
    """In-memory row store keyed by (aid, module_number), with None for an author's module_number and a module's aid."""

    def __init__(self, all_rules=True):
        self.all_rules = all_rules
        self.rows = {}
        self.links_of = defaultdict(set)

    def refusal(self, change):
        target, (aid, module) = change["target"], get_change_key(change)
        if self.all_rules and target == "author" and change["email"] is not None:
            if not re.fullmatch(r".+@.{2,}\..{2,}", change["email"], re.DOTALL):
                return "bad_email"
        if (
            self.all_rules
            and target == "link"
            and len(self.links_of[None, module]) >= 5
        ):
            return "module_full"
        if any(change[column] is None for column in REQUIRED_COLUMNS[target]):
            return "missing_value"
        if (aid, module) in self.rows:
            return "duplicate_key"
        if target == "author" and change["affiliation"] not in ("PT", "FT", "Contract"):
            return "unknown_reference"
        if target == "link" and not (
            (aid, None) in self.rows and (None, module) in self.rows
        ):
            return "unknown_reference"
        return None

    def insert(self, change):
        rejection_reason = self.refusal(change)
        if rejection_reason is None:
            aid, module = key = get_change_key(change)
            self.rows[key] = change
            if change["target"] == "link":
                self.links_of[aid, None].add(key)
                self.links_of[None, module].add(key)
        return rejection_reason

    def remove(self, key):
        """Delete a row, cascade to its links, and return the number of links deleted."""
        links = self.links_of.pop(key, set())
        for aid, module in [key, *links]:
            del self.rows[aid, module]
            self.links_of[aid, None].discard((aid, module))
            self.links_of[None, module].discard((aid, module))
        return len(links)

    def replay(self, changes):
        """Apply inserts and deletes in order and return (change_id, accepted, links_removed, still_stored) rows."""
        outcomes = []
        for change in deduplicate_and_sort(changes, "change_id"):
            accepted, links_removed = False, 0
            if change["action"] == "insert" and change["target"] in REQUIRED_COLUMNS:
                accepted = self.insert(change) is None
            elif change["action"] == "delete" and change["target"] in (
                "author",
                "module",
            ):
                if get_change_key(change) in self.rows:
                    accepted = True
                    links_removed = self.remove(get_change_key(change))
            outcomes.append((change["change_id"], accepted, links_removed))
        stored_ids = {change["change_id"] for change in self.rows.values()}
        return [(*outcome, outcome[0] in stored_ids) for outcome in outcomes]

    def run_statements(self, changes):
        """Run each insert statement atomically and return (statement_id, row_count, committed, failed_change_id) rows."""
        statements, outcomes = defaultdict(list), []
        for change in inserts(changes):
            statements[change["statement_id"]].append(change)
        for statement_id, rows in statements.items():
            failed_index = next(
                (index for index, row in enumerate(rows) if self.insert(row)), None
            )
            for row in reversed(rows[: failed_index or 0]):
                self.remove(get_change_key(row))
            failed_id = (
                None if failed_index is None else rows[failed_index]["change_id"]
            )
            outcomes.append((statement_id, len(rows), failed_index is None, failed_id))
        return outcomes

    def update(self, changes):
        """Apply author updates and return each stored author's values with its applied and rejected update counts."""
        counts = defaultdict(lambda: [0, 0])
        for change in deduplicate_and_sort(changes, "change_id"):
            if (change["action"], change["target"]) == ("update", "author") and (
                key := get_change_key(change)
            ) in self.rows:
                rejected = CourseModel(self.all_rules).refusal(change) is not None
                counts[key][rejected] += 1
                self.rows[key] = (
                    self.rows[key]
                    if rejected
                    else {**change, "change_id": self.rows[key]["change_id"]}
                )
        authors = {
            key: row for key, row in self.rows.items() if row["target"] == "author"
        }
        return [
            (*map(row.get, REQUIRED_COLUMNS["author"]), *counts[key])
            for key, row in authors.items()
        ]

    def keys(self):
        return [
            (change["change_id"], change["target"], *key)
            for key, change in self.rows.items()
        ]


class PriceModel:
    """Final prices after all requests, with each committed request and its resulting prices in ``commits``."""

    def __init__(self, requests, tracks, invoice_lines, own_lines_only=False):
        self.tracks = {row["track_id"]: row["unit_price"] for row in tracks}
        self.lines = {
            row["invoice_line_id"]: row["unit_price"] for row in invoice_lines
        }
        self.start = {"track": dict(self.tracks), "line": dict(self.lines)}
        self.commits, self.failures = [], []
        track_by_line = {
            row["invoice_line_id"]: row["track_id"] for row in invoice_lines
        }
        for request in deduplicate_and_sort(requests, "request_id"):
            track_id, line_id, amount = (
                request["track_id"],
                request["invoice_line_id"],
                request["amount"],
            )
            prices = (self.tracks.get(track_id), self.lines.get(line_id))
            if (
                None in (amount, *prices)
                or min(prices) + amount < 0
                or (own_lines_only and track_by_line[line_id] != track_id)
            ):
                self.failures.append(request)
                continue
            self.tracks[track_id], self.lines[line_id] = new_prices = tuple(
                price + amount for price in prices
            )
            self.commits.append(
                {**request, "after": new_prices, "change_id": len(self.commits) + 1}
            )

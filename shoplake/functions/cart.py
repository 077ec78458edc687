"""Cart-action vocabularies.

The storefront and the seeding job send cart actions in two vocabularies;
the jobs map both onto one.  The mapping values are stated together here.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Both vocabularies mapped to the normalised action (exact, case-sensitive).
ACTION_VOCABULARY = {
    "add": "add", "added": "add",
    "increase": "increase", "quantity_increase": "increase",
    "decrease": "decrease", "quantity_decrease": "decrease",
    "remove": "remove", "remove_item": "remove",
}

# Raw values the funnel query counts as additive cart actions, as written.
FUNNEL_ADD_ACTIONS = ("add", "increase", "added")


def normalise_action(col: Column) -> Column:
    """Map a raw cart action to add / increase / decrease / remove, else 'unknown'."""
    expr = None
    for raw, norm in ACTION_VOCABULARY.items():
        cond = col == F.lit(raw)
        expr = F.when(cond, F.lit(norm)) if expr is None else expr.when(cond, F.lit(norm))
    return expr.otherwise(F.lit("unknown"))


def action_from_delta(previous_quantity: Column, new_quantity: Column, delta: Column) -> Column:
    """Action the storefront sends for a quantity change (NULL when the delta is 0 or NULL)."""
    return (
        F.when((delta > 0) & (previous_quantity == 0), F.lit("added"))
        .when((delta < 0) & (new_quantity == 0), F.lit("remove_item"))
        .when(delta > 0, F.lit("quantity_increase"))
        .when(delta < 0, F.lit("quantity_decrease"))
    )

"""Defaults shared by the operators.

The numbers below are the business constants of the stock-risk, pricing and
recommendation rules.  Formula variants are parameters of the operators, not
copies of them.
"""

from __future__ import annotations

import datetime as _dt

# Snapshot date of the stock tables; every date-dependent operator takes an
# explicit as_of instead of reading the wall clock.
DEFAULT_AS_OF = _dt.date(2025, 7, 16)

# Stock assumed on hand when a lot has no recorded inventory.
DEFAULT_STOCK = 200
# Unit cost assumed for a lot without one: 45% of its list price.
DEFAULT_COST_SHARE = 0.45
# Threshold in days used when a category has no baseline.
DEFAULT_BASE_THRESHOLD = 30
# days_since_last_sale given to a lot that never sold.
NEVER_SOLD_DAYS = 999

# Canonical diet names, most to least restrictive.
DIETS = ["vegan", "vegetarian", "eggitarian", "non-vegetarian"]
# Diet rank used by the compatibility rule: a product suits a shopper when its
# rank is at most the shopper's.  Anything else ranks 3.
DIET_RANK = {"vegan": 0, "vegetarian": 1, "eggitarian": 2, "dairy": 2}
# Product categories of the store.
CATEGORIES = [
    "Dairy", "Vegetables", "Fruits", "Meat", "Grains", "Snacks",
    "Beverages", "Biscuits", "Sauces", "Spreads", "Cheese",
]
# Known allergens.
ALLERGENS = ["nuts", "dairy", "gluten", "soy", "eggs", "shellfish", "sesame", "mustard"]
GENDERS = ["male", "female", "other"]

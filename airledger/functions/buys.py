"""SQL predicates that classify buys as national (NTV) or direct response (DRTV).

The weekly and monthly reports use different rules, and only some comparisons are case-insensitive.
Published figures depend on these exact rules; ``reports.spend.summarize_buy_classes`` quantifies
the differences.
"""

_FIXED = "lower(buy_type_category) = 'fixed'"
_DIRECT_RESPONSE = "buy_type_category = 'DR'"
_FIXED_OR_DIRECT = "lower(buy_type_category) IN ('fixed', 'dr')"
_ON_CABLE = "c_b_s = 'National Cable'"
_BROADCAST_OR_SYNDICATION = "c_b_s IN ('National Broadcast', 'Syndication')"

WEEKLY_CLASSES = {
    "NTV": f"({_FIXED} AND {_ON_CABLE}) OR ({_FIXED_OR_DIRECT} AND {_BROADCAST_OR_SYNDICATION})",
    "DRTV": f"{_DIRECT_RESPONSE} AND {_ON_CABLE}",
}
MONTHLY_CLASSES = {"NTV": _FIXED, "DRTV": _DIRECT_RESPONSE}

# What a commercial advertises: membership, kits or both.
MESSAGES = ("ACOM", "DNA", "DUAL")

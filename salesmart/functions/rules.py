"""Default rule tables of the cleaning jobs, kept as plain data.

Every table is an argument default of the function that uses it, so a caller can pass its
own rules without touching code.
"""

from __future__ import annotations

# Country spellings, compared as lower-cased text without trailing spaces, that mean the US.
COUNTRY_ALIASES: dict[str, str] = {
    "u.s.a.": "United States",
    "usa": "United States",
    "united states of america": "United States",
}

# Quantity words accepted in the units column, compared as lower-cased text.
QUANTITY_WORDS: dict[str, int] = {"one": 1, "two": 2}

# Payment label repairs in priority order: (substring, ignoring case) -> label.
PAYMENT_LABELS: tuple[tuple[str, str], ...] = (
    ("pay pall", "PayPal"),
    ("credit", "Credit Card"),
)

# Yes/No flags: these keys mean "Yes", everything else "No".
YES_KEYS: tuple[str, ...] = ("y", "yes")

# Discontinued flag: these trimmed lower-cased values mean "True", everything else "False".
TRUE_KEYS: tuple[str, ...] = ("true", "yes", "1")

# Number words of the discount-percent column, matched as substrings in this order.
NUMBER_WORDS: tuple[tuple[str, int], ...] = (
    ("fifteen", 15),
    ("ten", 10),
    ("twenty", 20),
    ("hundred", 100),
    ("zero", 0),
    ("nine", 9),
    ("eight", 8),
    ("seven", 7),
    ("six", 6),
    ("five", 5),
    ("four", 4),
    ("three", 3),
    ("two", 2),
    ("one", 1),
)

# Product category keywords in priority order. A keyword matches as a substring of the
# lower-cased, untrimmed product name; the first rule with a match wins.
CATEGORY_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Intake & Exhaust", ("turbo", "intercooler", "downpipe", "exhaust", "cat-back", "header",
                          "muffler", "intake", "air filter", "cold air")),
    ("Transmission & Drivetrain", ("clutch", "flywheel", "gear", "transmission", "drivetrain",
                                   "lsd", "differential")),
    ("Suspension & Handling", ("suspension", "coilover", "spring", "damper", "shock", "camber",
                               "control arm", "bushing")),
    ("Brakes & Rotors", ("brake", "rotor", "caliper", "pad", "line")),
    ("Wheels & Tires", ("wheel", "rim", "lug", "spacer", "tire")),
    ("Cooling", ("radiator", "oil cooler", "coolant", "thermostat")),
    ("Electronics", ("ecu", "boost controller", "gauge", "wideband", "sensor", "electronic")),
    ("Exterior & Aerodynamics", ("aero", "diffuser", "lip", "spoiler", "splitter", "canard",
                                 "body kit", "fender", "bumper")),
    ("Fuel System", ("fuel pump", "injector", "rail", "regulator")),
    ("Maintenance", (" filter", "oil", "spark plug")),
)

UNCATEGORIZED = "Uncategorized"

# Date layouts tried in order after '/' became '-' and a time suffix was dropped.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-M-d",
    "M-d-yyyy",
    "yyyyMMdd",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)

# Text shape of each layout above; the parser only sees text of the right shape.
DATE_SHAPES: dict[str, str] = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M-d-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "d-MMM-yyyy": r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
}

# Discount band upper limits (fractions): up to LOW is Low, up to MEDIUM is Medium.
BAND_LOW_MAX = "0.05"
BAND_MEDIUM_MAX = "0.15"

# Order years that make up the sales fact.
FACT_YEARS: tuple[int, ...] = (2021, 2022, 2023, 2024)

# Raise this when a rule above or a cleaning step changes: facts published under another version
# are then rebuilt.
RULES_VERSION = 3

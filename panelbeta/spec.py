"""Model specification: factor lists, panel column names and presets.

The factor lists below are the model's published factor set. They must match the
panel's exposure column names exactly, and their order fixes the order of every
coefficient vector, wide output column and long output ``position``.
"""

from __future__ import annotations

# The 17 style factors of the equity model, in model order (WORLD is the market
# factor and is 1 wherever present).
STYLE_FACTORS: tuple[str, ...] = (
    "WORLD",
    "BETA",
    "BTOP",
    "DIVYILD",
    "EARNQLTY",
    "EARNVAR",
    "EARNYILD",
    "GROWTH",
    "INVSQLTY",
    "LEVERAGE",
    "LIQUIDTY",
    "LTREVRSL",
    "MIDCAP",
    "MOMENTUM",
    "PROFIT",
    "RESVOL",
    "SIZE",
)

# The 45 industry factors of the equity model, in model order.
INDUSTRY_FACTORS: tuple[str, ...] = (
    "AEROSPCE",
    "AIRLINES",
    "DIVMETAL",
    "AUTOCOMP",
    "BANKS",
    "BIOTECH",
    "BLDCNSTR",
    "CHEMICAL",
    "COMMSVCS",
    "COMMUNIC",
    "COMPUTER",
    "CONSTPP",
    "CONSDUR",
    "CONSVCS",
    "DIVFIN",
    "ENERGY",
    "AGROCHEM",
    "FOODPRD",
    "FOODRETL",
    "GOLD",
    "HLTHEQP",
    "HLTHSVC",
    "HSHLDPRD",
    "INOILGAS",
    "INSURNCE",
    "INTERNET",
    "SOFTWARE",
    "MACHINRY",
    "MEDIA",
    "OILGAS",
    "OILEXPL",
    "PHARMA",
    "PRECMETL",
    "REALEST",
    "RETAIL",
    "SEMICOND",
    "SMICNDEQ",
    "STEEL",
    "TELECOM",
    "TRNSPORT",
    "UTILITY",
    "CAPMRKTS",
    "RGNLBNKS",
    "THRIFTS",
    "RLESTMNG",
)

# All 62 factors: styles first, then industries.
FACTORS: tuple[str, ...] = STYLE_FACTORS + INDUSTRY_FACTORS

# Default factors of the mean / Sharpe summary, in report order.
SUMMARY_FACTORS: tuple[str, ...] = (
    "BETA",
    "WORLD",
    "GROWTH",
    "EARNYILD",
    "MOMENTUM",
    "SIZE",
    "PROFIT",
    "RESVOL",
)

# Default factors of the trailing-mean charts, in chart order.
TRAILING_FACTORS: tuple[str, ...] = ("MOMENTUM", "BETA", "EARNYILD")

# Panel columns other than the exposures.
KEY_COLUMNS: tuple[str, ...] = ("security_id", "date")
DATE = "date"
TARGET = "ret"
RISK = "srisk"
WEIGHT = "regwt"
COUNTRY = "country_gem4"
UNIVERSE_FLAGS: tuple[str, ...] = ("aci_us", "aci_usmc")
DELIVERED_AT = "delivered_at"
SOURCE_FILE = "source_file"

# The 11 non-exposure columns of a landed panel row, in output order.
PANEL_ID_COLUMNS: tuple[str, ...] = (
    "security_id",
    "asset_code",
    "name",
    "date",
    "country_gem4",
    "aci_us",
    "aci_usmc",
    "ret",
    "srisk",
)
PANEL_TAIL_COLUMNS: tuple[str, ...] = ("source_file", "delivered_at")

# Numeric panel columns that corrections and restatement audits may touch.
VALUE_COLUMNS: tuple[str, ...] = ("ret", "srisk") + FACTORS

# Default country of the regression universe (compared exactly).
DEFAULT_COUNTRY = "USA"

# Relative cutoff under which singular values count as zero in least-norm fits.
DEFAULT_RCOND = 1e-10

# Months per year, for annualising Sharpe ratios of monthly returns.
PERIODS_PER_YEAR = 12


def controlled_model(style: str, industries: tuple[str, ...] = INDUSTRY_FACTORS) -> tuple[str, ...]:
    """Factors of the industry-controlled fit of one style: the style, then all industries."""
    return (style,) + tuple(industries)


def default_models(
    styles: tuple[str, ...] = STYLE_FACTORS,
    industries: tuple[str, ...] = INDUSTRY_FACTORS,
) -> dict[str, tuple[str, ...]]:
    """Models fitted together by the multi-model job: full, styles only, and one per style."""
    models: dict[str, tuple[str, ...]] = {
        "full": tuple(styles) + tuple(industries),
        "styles": tuple(styles),
    }
    for s in styles:
        models[f"ctl_{s}"] = controlled_model(s, industries)
    return models

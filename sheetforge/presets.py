"""Word lists and settings of the station-compliance deliveries.

Every operator takes these as parameters; the values here are the defaults
for the invariants and extraction workbooks this library was built for.
"""

from __future__ import annotations

# Header keywords of station sheets (substrings, not accent-folded).
STATION_HEADER_KEYWORDS = (
    "centre de coût",
    "city",
    "cost",
    "management",
    "methode de gestion",
    "name",
    "segmentation",
    "station",
    "ville",
)
STATION_HEADER_DEFAULT = 4

# Header keywords of compliance (study) sheets: the station list plus these.
STUDY_HEADER_KEYWORDS = STATION_HEADER_KEYWORDS + ("gestion", "method", "nom")
STUDY_HEADER_DEFAULT = 4

# Header keywords of extraction sheets.
EXTRACTION_HEADER_KEYWORDS = (
    "action",
    "commentaire",
    "description",
    "hse invariant",
    "inspection",
    "question",
)
EXTRACTION_HEADER_DEFAULT = 0

# Rows searched for a header.
HEADER_PROBE_ROWS = 12

# Number of leading station attribute columns in invariants sheets.
STATION_COLUMNS = 5
STATION_FIELDS = ("cost_center", "station_name", "city", "segmentation", "management_method")

# Columns per compliance rule block.
BLOCK_SIZE = 3

# A lower-cased header containing one of these ends the rule blocks.
BLOCK_STOP_WORDS = (
    "suivi",
    "mesures",
    "sécurité",
    "atg",
    "compensat",
    "type of farm",
    "nombre de site ayant",
    "100% des inv",
    "nombre de réservoir",
    "date du dernier contrôle",
    "type de fosse",
)

# A lead header containing this marks a regional (non-station) block.
REGIONAL_BLOCK_MARK = "afr"

# Rule id: a whole word of 1-4 letters followed by 1-3 digits.
RULE_ID_PATTERN = r"(?U)\b[A-Za-z]{1,4}[0-9]{1,3}\b"

# Extraction workbook sheets.
MASTER_SHEET = "HSE Invariants"
QUESTIONS_SHEET = "Questions"
INSPECTIONS_SHEET = "Inspections"
EXTRACTION_SHEETS = (MASTER_SHEET, QUESTIONS_SHEET, INSPECTIONS_SHEET)

# Master sheet header synonyms (compared lower-cased and trimmed).
MASTER_COLUMN_ALIASES = {
    "cost center": "station_code",
    "station code": "station_code",
    "code station": "station_code",
    "name": "station_name",
    "station name": "station_name",
    "management method": "management_method",
    "mode de gestion": "management_method",
    "affiliate": "affiliate",
}

# Questionnaire station-code headers, in order of preference.
ANSWER_CODE_HEADERS = ("cost center", "station code", "code station", "centre de coût", "centre de cout")

# Questionnaire question ids, compared with separators removed.
D02_QUESTION = "d02"
EP11_QUESTION = "ep11"
ENRICHED_RULE = "EP11"

# Fuzzy name matching.
MATCH_THRESHOLD = 50
DUPLICATE_NAME_THRESHOLD = 90
# Name matches under this score are listed for review.
REVIEW_BELOW = 80

# Station attributes historized by the warehouse load.
HISTORY_ATTRIBUTES = (
    "country_code",
    "cost_center",
    "station_name",
    "city",
    "segmentation",
    "management_method",
)

# Files older than this (by name date) are reported late.
LATE_DELIVERY_DAYS = 7

# Months of the delivery span reported by the month-end history view (first days).
HISTORY_SPAN = ("2024-07-01", "2025-12-01")

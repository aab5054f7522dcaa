"""Column expressions used across the jobs: names, codes, periods and numbers."""

from civicpanel.functions.codes import (
    age_in_year, parse_quarter, postal_code_in, roc_date, roc_year_of,
    town_code, village_code,
)
from civicpanel.functions.names import (
    clean_place, resolve_renamed_counties, strip_whitespace,
)
from civicpanel.functions.numeric import (
    flag_above, parse_number, ratio, recode, round_half_even, round_half_up,
    sigmoid,
)

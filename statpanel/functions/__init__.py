"""Column functions: locale numbers and dates, Spanish labels, decimal cutting,
amount and trend formatting, text keys.  All are native Spark expressions
except amount formatting, which needs exact rounding of the stored double."""

from statpanel.functions.parsing import (excel_serial_date, implied_decimals, parse_day_first,
                                         parse_month_es, parse_number_es, parse_number_us,
                                         parse_percent_es, parse_rate_es)
from statpanel.functions.formatting import (cut_decimals, format_amount_es, month_label_es,
                                            trend_label, trend_word)
from statpanel.functions.text import (decode_entities, extract_es_numbers, first_integer,
                                      name_key, strip_tags, trim_all)

__all__ = [
    "excel_serial_date", "implied_decimals", "parse_day_first", "parse_month_es",
    "parse_number_es", "parse_number_us", "parse_percent_es", "parse_rate_es",
    "cut_decimals", "format_amount_es", "month_label_es", "trend_label", "trend_word",
    "decode_entities", "extract_es_numbers", "first_integer", "name_key", "strip_tags",
    "trim_all",
]

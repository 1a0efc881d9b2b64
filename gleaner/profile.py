"""Site profile: the literal values that decide what the extractors return.

Every job reads its patterns, class names, keywords, placeholders and export
labels from a :class:`SiteProfile`.  The default profile describes the
business directory the bundled data was harvested from; another directory
with the same page layout only needs a new profile.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Address keywords of the title rule: a title part whose lower-case form
# contains any of these literal strings starts the address.
ADDRESS_KEYWORDS = (
    "улица", "проспект", "переулок", "бульвар", "шоссе", "тупик", "микрорайон",
    "мкр", "район", "квартал", "площадь", "набережная", "аллея", "проезд",
    "жилой комплекс", "жк", "ул.", "пр.", "пр-т", "көшесі", "даңғылы",
    "шағын ауданы",
)

# Placeholders written into empty cells of the exported tables.
UNKNOWN_NAME = "Неизвестно"
NOT_GIVEN = "Не указано"
NO_RATING = "Нет рейтинга"
ZERO = "0"
DEFAULT_CATEGORY = "Кафе"


@dataclass(frozen=True)
class SiteProfile:
    """Patterns and names of one directory site."""

    host: str = "https://gorkarta.example"
    brand: str = "ГорКарта"
    site_token: str = "gorkarta"
    detail_marker: str = "/firm/"
    pager_class: str = "pgr-x1"
    page_link_class: str = "pgr-num"
    active_class: str = "pgr-on"
    button_class: str = "pgr-btn"
    disabled_button_class: str = "pgr-btn-off"
    address_keywords: tuple[str, ...] = ADDRESS_KEYWORDS
    # Phrase that precedes the category list in the meta description.
    directions_phrase: str = "как доехать."
    currency_suffix: str = " тнг"
    file_prefix: str = "cafe_"
    file_suffix: str = ".html"
    default_max_pages: int = 500
    stall_limit: int = 3
    # Export labels of the listing table, in column order.
    listing_labels: tuple[str, ...] = field(default=(
        "№", "Название", "Адрес", "Телефон", "Рейтинг", "Отзывов", "Фото",
        "Средний чек", "Категории", "URL ГорКарта", "HTML файл",
    ))

    # ---- regular expressions, written for Java (Spark) -------------------
    # (?U) makes \s, \d and \w Unicode-aware, as they are in Python's re.

    @property
    def title_suffix_re(self) -> str:
        """Trailing ' — <brand>' of a page title, any dash, any letter case."""
        return r"(?iU)\s*[—–-]\s*" + re.escape(self.brand) + "$"

    @property
    def keyword_re(self) -> str:
        return "(?:" + "|".join(re.escape(k) for k in self.address_keywords) + ")"

    @property
    def categories_re(self) -> str:
        return r"(?iU)" + re.escape(self.directions_phrase) + r"\s*([^.]+)"


DEFAULT_PROFILE = SiteProfile()

# Field patterns of the meta description and og:description texts.
# Digit groups are written as \d(?:[\d\s]*\d)? which accepts the same strings
# as \d+(?:\s*\d+)* without nested quantifiers.
DESC_CHECK_RE = r"(?U)[Чч]ек\s*(\d(?:[\d\s]*\d)?)\s*(?:тнг|тг|₸)"
DESC_REVIEWS_RE = r"(?U)(\d(?:[\d\s]*\d)?)\s*отзыв"
RATING_RE = r"(?U)[Оо]ценка\s*(\d+[.,]\d+)"
PHOTOS_RE = r"(?U)(\d+)\s*фото"
OG_REVIEWS_RE = r"(?U)(\d+)\s*отзыв"
OG_CHECK_RE = r"(?U)[Чч]ек\s*(\d+)\s*(?:тнг|тг)"
# Raw-text fallback for an og:description hidden in a comment or odd markup.
OG_RAW_RE = r"""(?U)property=["']og:description["']\s+content=["']([^"']+)["']"""
# First h1 of a fetched body, matched as text: quick venue name.
H1_RE = r"(?is)<h1[^>]*>(.*?)</h1>"
TAG_RE = r"<[^>]+>"

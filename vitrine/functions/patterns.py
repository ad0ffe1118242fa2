"""Regular expressions and default vocabularies of the collection pipeline.

All patterns are Java regular expressions as Spark evaluates them.  ``(?U)``
makes ``\\d``, ``\\s`` and ``\\w`` Unicode-aware and case folding Unicode-wide;
word boundaries are written as explicit look-arounds over Unicode letters,
numbers and ``_`` so they do not depend on the regex engine's own definition.
"""

# Brazilian money amount: 1 to 3 digits, dot-separated thousands, comma and two decimals.
BR_NUMBER = r"\d{1,3}(?:\.\d{3})*,\d{2}"
# A review count written with dot-separated thousands.
COUNT = r"\d{1,3}(?:\.\d{3})*"
# A decimal rating optionally followed by "/ 5" or "de 5".
RATING_TEXT = r"(\d+[.,]\d+)\s*(?:/|de)?\s*5"
# A rating on an explicit five-point scale, e.g. "4,5 de 5" or "4.5/5".
RATING_SCALE = r"(\d+(?:[.,]\d+)?)\s*(?:de|/)\s*5\b"
# A bare number, the fallback when no scale is written.
RATING_BARE = r"\b(\d+(?:[.,]\d+)?)\b"
# Storage size such as "128GB" or "256 gb" (matched ignoring case).
STORAGE = r"(\d{2,4}\s?GB)"
# Characters that end a model name inside a title.
MODEL_STOP = r"[-|,(]"
# "Vendido por X" / "Vendido e entregue por: X" seller lines in page text (ignoring case).
SOLD_BY = r"Vendido(?: e entregue)? por[: ]+([A-Za-z0-9\-._\s]+)"
# Scheme and authority of a URL (applied to the lower-cased URL).
AUTHORITY = r"^[a-z][a-z0-9+.-]*://([^/?#]*)"

# Characters counted as part of a word.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"

# Colour words recognised in titles, matched as whole words ignoring case.
COLOURS = ["preto", "black", "azul", "blue", "verde", "green", "branco", "white", "cinza",
           "gray", "graphite", "violet", "violeta", "pink", "rosa"]

# Brands recognised in titles, in priority order (the first listed brand found wins).
BRANDS = ["Apple", "Samsung", "Motorola", "Xiaomi", "Nokia", "Asus", "Google", "Sony", "LG",
          "Realme", "OnePlus", "Huawei", "Infinix", "OPPO", "Vivo", "Lenovo"]

# Watchlist headers that name the product column.
NAME_HEADERS = ["nome", "produto", "product", "item", "descricao", "descrição"]

# Price selectors per store family, then the ones applied to every page.
SELECTORS_MAGALU = ['[data-testid="price-value"]', '[data-testid="price-big"]',
                    '[data-testid="price-amount"]', '[class*="Price"]', '[itemprop="price"]']
SELECTORS_KABUM = ['[data-testid="product-price"]', 'span.finalPrice', 'h4.finalPrice',
                   '.priceCard strong', '[itemprop="price"]']
SELECTORS_COMMON = ['[itemprop="price"]', '[data-testid*="price"]', '[class*="price"]']

# Name given to a product brand that is not in the list, and to an unnamed supplier.
UNKNOWN_BRAND = "Desconhecida"
UNKNOWN_PARTY = "Desconhecido"

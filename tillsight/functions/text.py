"""Tokenization of review comments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words too common in reviews to be informative: Portuguese function words and e-commerce terms.
STOP_WORDS = tuple("""
    de a o que e do da em um para com uma os no se na por mais as dos como mas ao ele das à seu sua ou quando
    muito nos já eu também só pelo pela até isso ela entre depois sem mesmo aos durante nem nas meu nao không
    foi está era bem boa bom produto compra pedido entrega recebi
    """.split())

# A token is a sequence of ASCII letters and characters from U+00C0 to U+00FF.
_WORD_PATTERN = "[a-zÀ-ÿ]+"
_UPPERCASE_LETTERS = "".join(filter(str.isupper, map(chr, range(0x100))))


def words(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokenize text into lowercase words and remove stop words.

    Order and duplicates are preserved. Null input returns an empty array.
    """
    # Full Unicode lowercasing would turn some separators, such as the Kelvin sign, into letters.
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()
    )
    return F.filter(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        lambda token: ~token.isin(*stop_words),
    )

"""Normalise case, leetspeak and homoglyphs, so that "1d10t", "IDIOT" and its Cyrillic look-alike compare equal."""

import re
import unicodedata

# Cyrillic, Greek and small-capital homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьβΒʙ",
    "c": "сСϲᴄ¢",
    "d": "ԁđᴅ",
    "e": "еЕεΕᴇ€",
    "g": "ɡɢ",
    "h": "нНһΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟøᴏ",
    "p": "рРρΡᴘ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_COMBINING_MARKS = range(0x300, 0x370)
# Leetspeak substitutions. Since "1" can mean "i" or "l", both letters normalise to "i".
_LEET_SYMBOLS = "@$!"
_LEET_TRANSLATION = bytes.maketrans(b"01345789@$!l", b"oieastbgasii")
# Standalone numbers, trailing symbols and leading exclamation marks are not leetspeak.
_NON_LEET_PATTERN = re.compile(
    r"[0-9@$!](?:(?<= [0-9@$!])[0-9@$!]*+(?= )|(?<=[^@$!][@$!])[@$!]*+(?= )|(?<= !)!*+)"
)


class TextNormaliser(dict):
    """Normalises text, caching the result for each code point."""

    def words(self, text: str) -> list[str]:
        """Split text into normalised words on spaces and punctuation, dropping invisible characters and stray marks.

        Accented letters are preserved, since they distinguish words in many languages.
        """
        normalised = _NON_LEET_PATTERN.sub(
            "", unicodedata.normalize("NFC", f" {text} ").translate(self)
        )
        return normalised.encode().translate(_LEET_TRANSLATION).decode().split()

    def __missing__(self, code: int) -> str:
        replacement = _HOMOGLYPH_TO_LATIN.get(chr(code)) or unicodedata.normalize(
            "NFKC", chr(code)
        )
        self[code] = "".join(map(_normalise_character, replacement))
        return self[code]


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in _COMBINING_MARKS:
        return ""
    if category[0] in "LMN" or character in _LEET_SYMBOLS:
        return _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
            character.casefold(), character.casefold()
        )
    return " "

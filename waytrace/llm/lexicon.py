"""Lowercase word lists for English, German, French and Spanish."""

# The most frequent function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from or an have not",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au",
    "es": "de la que el en y los se del las un por con no su una para es al lo",
}

# Additional English words that start sentences and questions, and are not names when capitalised.
SENTENCE_STARTERS = """
    i you he she we they his her their there if how what when where which who why each every then
    after before but find given suppose
"""

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time and money: names with a regular -s plural, then other forms.
UNIT_NAMES = """
    meter metre kilometer kilometre centimeter centimetre mile yard gram kilogram pound ounce ton
    liter litre gallon cup second minute hour day week month year dollar euro cent degree
"""
UNIT_FORMS = "inch inches foot feet mm cm m km ft mg g kg lb lbs oz ml min h mph percent % $ € £ ¥"


def stop_words() -> list[str]:
    """Return the sorted, deduplicated stop words of all four languages."""
    return sorted({word for words in STOP_WORDS.values() for word in words.split()})


def units() -> list[str]:
    names = UNIT_NAMES.split()
    return [*names, *(f"{name}s" for name in names), *UNIT_FORMS.split()]

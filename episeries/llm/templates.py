"""Normalize texts to *templates*: case-folded tokens without punctuation, with placeholders for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    concat_ws,
    contains,
    forall,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from episeries.llm.expressions import index_range, let, null_to_empty

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{3ffff}"

# Matches a run of letters, one letter of an unspaced script, a number with separators, or a currency/percent/degree sign.
TOKEN_PATTERN = (
    rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|\p{{L}}\p{{M}}*|"
    r"\p{N}+(?:[.,]\p{N}+){0,8}|[\p{Sc}%°]"
)

# Numbers written as words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()

# Units of length, mass, volume, time, speed and currency. They are treated as slots only directly after a number.
UNIT_WORDS = (
    "mm cm m km millimeters centimeters centimetres meter meters metre metres kilometer kilometers kilometre "
    "kilometres inch inches ft foot feet yard yards mi mile miles "
    "mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonnes "
    "ml l milliliters liter liters litre litres cup cups pint pints gallon gallons "
    "ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "mph kph knots cent cents dollar dollars euro euros yen rupees usd eur gbp percent degree degrees"
).split()

# Unit symbols, which may come before or after their number.
UNIT_SYMBOLS = list("$€£¥₹%°")

# English words that often start a sentence, so capitalization does not mark them as names.
SENTENCE_START_WORDS = (
    "after an and at before but calculate each every find for given he her his how if in it of on she so suppose "
    "that the then there they this to we what when where which while who why you"
).split()

# Maximum number of extra words that a substituted name may have.
LONGER_NAME = 3


def canonical_form(text: Column | str) -> Column:
    """Return a struct of the case-folded ``words`` and the ``template``, in which placeholders replace slot values.

    A name is a word with an uppercase letter followed by a lowercase one, unless it is in ``SENTENCE_START_WORDS``.
    """

    def build_struct(tokens: Column, words: Column) -> Column:
        def is_number(word: Column) -> Column:
            return (word < ":") & (word >= "0") | word.isin(NUMBER_WORDS)

        def to_template_token(word: Column, i: Column) -> Column:
            is_unit = word.isin(UNIT_WORDS + UNIT_SYMBOLS) & (
                word.isin(UNIT_SYMBOLS) | is_number(get(words, i - 1))
            )
            is_name = (
                (tokens[i] != word)
                & ~word.isin(SENTENCE_START_WORDS)
                & tokens[i].rlike(r"\p{Lu}\p{M}*\p{Ll}")
            )
            return (
                when(is_number(word), NUMBER)
                .when(is_unit, UNIT)
                .when(is_name, NAME)
                .otherwise(word)
            )

        return struct(
            words.alias("words"), transform(words, to_template_token).alias("template")
        )

    def casefold(tokens: Column) -> Column:
        return when(size(tokens) > 0, split(join_and_casefold(tokens), " ")).otherwise(
            tokens
        )

    return let(
        tokens_of(text),
        lambda tokens: let(casefold(tokens), lambda words: build_struct(tokens, words)),
    )


def tokens_of(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(TOKEN_PATTERN), 0)


def join_and_casefold(tokens: Column) -> Column:
    # The sharp s is normally uppercased to SS, so fold it to "ss" to match uppercased copies.
    return replace(lower(array_join(tokens, " ")), lit("ß"), lit("ss"))


def part_starts(template: Column) -> Column:
    """Return the start index of each template *part*: a literal word, or a slot (a run of the same placeholder)."""

    def continues_slot(i: Column) -> Column:
        return template[i].eqNullSafe(get(template, i - 1)) & is_slot(template[i])

    return F.filter(index_range(size(template)), lambda i: ~continues_slot(i))


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def mark_numbers_and_units(words: Column, template: Column) -> Column:
    """Prefix numbers with ``#`` and units with ``@``, the format that ``window_pattern`` matches."""
    return zip_with(
        words,
        template,
        lambda word, kind: concat_ws(
            "", when(kind == NUMBER, "#").when(kind == UNIT, "@"), word
        ),
    )


def window_pattern(parts: Column) -> Column:
    """Build a regex for space-delimited marked words, with a capture group per slot in ``parts`` (``kind``, ``length``).

    A name slot matches any unmarked words. At either end it has no boundary, so only the nearest word is captured.
    """

    def part_to_regex(part: Column, i: Column) -> Column:
        max_extra_words = when((i == 0) | (i == size(parts) - 1), 0).otherwise(
            part.length - 1 + LONGER_NAME
        )
        return (
            when(part.kind == NUMBER, r"(#\S+(?: #\S+)*+)")
            .when(part.kind == UNIT, r"(@\S+(?: @\S+)*+)")
            .when(
                part.kind == NAME,
                format_string("([^#@ ]++(?: [^#@ ]++){0,%d}?)", max_extra_words),
            )
            .otherwise(part.kind)
        )

    return concat_ws(" ", lit(""), transform(parts, part_to_regex), lit(""))


def slots_agree(fillings: Column) -> Column:
    """Check that each (``kind``, ``asked``) pair maps to a single ``found`` value and that distinct names stay distinct.

    A name is considered consistent with a longer name that contains it.
    """

    def with_longest_value(slot: Column) -> Column:
        occurrences = F.filter(
            fillings,
            lambda other: (other.kind == slot.kind) & (other.asked == slot.asked),
        )
        by_length = transform(
            occurrences.found, lambda found: struct(length(found), found.alias("found"))
        )
        return slot.withField("value", array_max(by_length).found)

    def are_consistent(slots: Column) -> Column:
        def matches_value(slot: Column) -> Column:
            is_contained = contains(
                *(format_string(" %s ", words) for words in (slot.value, slot.found))
            )
            return (slot.found == slot.value) | (slot.kind == NAME) & is_contained

        names = F.filter(slots, lambda slot: slot.kind == NAME)
        return forall(slots, matches_value) & (
            size(array_distinct(names.asked)) == size(array_distinct(names.value))
        )

    return let(transform(fillings, with_longest_value), are_consistent)

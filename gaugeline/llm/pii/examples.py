"""Synthetic letters and notes with labelled PII spans, used to train the default model.

The model uses word shapes and context cues rather than the words themselves, so names can be random syllables.
"""

from __future__ import annotations

from random import Random
from string import Formatter

from gaugeline.llm.pii.patterns import luhn_remainder
from gaugeline.llm.spans import Span

# Entity field names are prefixed with their PII kind. Cue templates identify an entity by its context or format;
# repeat-mention templates reuse the value without a cue.
CUE_TEMPLATES = (
    "Dear {name_first} {name_last}, your order has left.",
    "Dear Ms {name_last}, we are sorry.",
    "Hello {name_first}, it is late.",
    "My name is {name_first} {name_last}.",
    "It was signed by {name_first} {name_initial}. {name_last} in {place}.",
    "Patient: {name_capitals} was seen on Monday.",
    "We met Dr. {name_last} at the {place} {word}.",
    "Ask Mr. {name_first} {name_last} about it.",
    "Regards,\n{name_first} {name_last}\n",
    "Call me on {phone_local} today.",
    "Tel. {phone_local}\n",
    "The phone number is {phone_local}.",
    "Card number: {card_mistyped} was refused.",
    "It is the Visa ending in {card_tail}.",
    "The IP address is {ip_six}.",
    "Send mail at {email_bare} soon.",
    "{word} {phone_full} {word} was there.",
    "It went to {email_full} {place} first.",
    "{card_full} {word} was charged.",
    "They came from {ip_four} {word} twice.",
)
REPEAT_MENTION_TEMPLATES = (
    "{name_last} did not agree.",
    "Later {name_first} came back.",
    "It is {name_last}'s turn.",
    "{name_first} {name_last} left {place} in {year}.",
    "The sign said {name_capitals} in red.",
    "Nobody answered {phone_local} all day.",
    "They found {card_mistyped} in the log.",
    "Then {card_tail} was blocked.",
    "Traffic from {ip_six} rose.",
)
NEUTRAL_TEMPLATES = (
    "{word} was built in {year}.",
    "{word} is near {place}.",
    "{place} {word} lies on the coast, like {place}.",
    "Dear Customer, the {place} {word} is closed.",
    "Hello World, this is {place}.",
    "{capitals} {capitals} IS ON SALE!",
    "Order {number} has {small} parts, and part {code} costs {year}.",
    "Parcel {serial} left on {date}.",
    "See {word} {small} and plan B in version {small}.{small}.",
    "Thanks. {word} is next.",
    "The call in {place} took {small} minutes.",
    "A card with {place} on it costs {small}.",
    "Follow @{word} or run build@{small} now.",
)
KINDS = ("name", "phone", "card", "ip", "email")
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ni", "bel", "do", "ze", "qui")


def generate_labelled_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    cue_templates = rng.sample(CUE_TEMPLATES, rng.randrange(4))
    cued_fields = {
        field for template in cue_templates for field in _get_entity_fields(template)
    }
    cued_fields |= {"name_capitals"} if "name_last" in cued_fields else set()
    cued_fields |= {"card_tail"} if "card_full" in cued_fields else set()
    repeat_templates = [
        template
        for template in REPEAT_MENTION_TEMPLATES
        if _get_entity_fields(template) <= cued_fields
    ]
    templates = cue_templates + rng.choices(NEUTRAL_TEMPLATES, k=rng.randint(1, 6))
    templates += (
        rng.choices(repeat_templates, k=rng.randint(1, 5)) if repeat_templates else []
    )
    rng.shuffle(templates)

    values = _generate_field_values(rng)
    text = ""
    spans = []
    for literal, field, _, _ in Formatter().parse(" ".join(templates)):
        start = len(text) + len(literal)
        text += literal + values.get(field, "")
        if field and field.startswith(KINDS):
            spans.append(Span(field.partition("_")[0], start, len(text), False))
    return text, spans


def _get_entity_fields(template: str) -> set[str]:
    return {
        field
        for _, field, _, _ in Formatter().parse(template)
        if field and field.startswith(KINDS)
    }


def _generate_field_values(rng: Random) -> dict[str, str]:
    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=4)).title()

    def make_number(*formats: str) -> str:
        return "".join(
            str(rng.randrange(10)) if char == "#" else char
            for char in rng.choice(formats)
        )

    last_name, card_number = make_word(), make_number(
        "4##############", "4### #### #### ###", "4###-####-####-###"
    )
    card_number += str(
        -luhn_remainder([int(digit) for digit in f"{card_number}0" if digit.isdigit()])
        % 10
    )
    return {
        "name_first": make_word(),
        "name_initial": make_word()[0],
        "name_last": last_name,
        "name_capitals": last_name.upper(),
        "phone_local": make_number(
            "555-####", "(###) 555-####", "0## #######", "0### ### ####", "0#########"
        ),
        "phone_full": make_number(
            "+1 (###) 555-####", "+44 ## #### ####", "+49##########"
        ),
        "card_full": card_number,
        "card_mistyped": make_number(
            "#### #### #### ####", "################", "####-####-####-####"
        ),
        "card_tail": card_number[-4:],
        "ip_four": make_number("10.##.#.1##"),
        "ip_six": make_number("2001:db8::#a:#f", "2001:db8:#:#b::##"),
        "email_full": f"{make_word().lower()}@example.org",
        "email_bare": f"{make_word().lower()}@intranet",
        "word": make_word(),
        "place": make_word(),
        "capitals": make_word().upper(),
        "year": make_number("19##"),
        "small": make_number("#", "##"),
        "number": make_number("######", "##########"),
        "serial": make_number("#############", "####################"),
        "code": make_number("###-####", "X##-#"),
        "date": make_number("20##-0#-1#", "1#.0#.20##"),
    }

"""Generate labelled training examples by inserting synthetic PII into passages from an unlabelled corpus.

Names, towns and products are all generated from the same random syllables, so a model can distinguish them
only by their context and by other mentions in the same text.
"""

import random
import re
from collections.abc import Sequence

from pricelake.llm.mentions import CUES, Span

# Templates that contain PII, in English, German, French and Spanish.
INTRODUCTION_TEMPLATES = """Mr. {last} agreed.|We met Mrs. {last} there.|Ask Ms. {full} first.|Dr. {full} will see you.
Then Dr. {last} left.|Prof. {full} spoke.|It went to Mr. {full} today.|They thanked Mr {last} for it.|Ms. {last} knew.
Mrs. {full} came.|My name is {full}.|Hello, my name is {first} and I work here.|Dear {first},|Dear {full},
Sincerely, {full}|Best regards, {full}|Name: {full}|Patient: {full}|Please contact {full} about it.
It was written by {full}.|It was signed by {full} on Monday.|{full} was born in {town}.|Then {full} said no.
Herr {last} kam.|Wir danken Frau {full} sehr.|Mein Name ist {full}.|Fragen Sie Herrn {full} danach.
Monsieur {last} est là.|Merci à Madame {full} pour tout.|Je m'appelle {full}.|Mme {last} arrive.
El señor {last} llegó.|Gracias a la señora {full} por todo.|Me llamo {full}.|Sr. {full} firma."""
PII_DETAIL_TEMPLATES = """Call me at {phone}.|Phone: {phone}|Tel. {phone}|Her phone number is {phone} now.|Mobile: {phone}
Telefon: {phone}|Téléphone : {phone}|Teléfono: {phone}|Reach us on +{country} {phone} today.|SSN: {id}
My account number is {id}.|His passport number {id} expired.|Account: {id}|Kontonummer {id}|Her SSN is {id}.
She lives at {house} {street}.|Address: {house} {street}, {town}|Send it to {house} {street} please.
Adresse: {road} {house}|Er wohnt in der {road} {house} allein."""
# Ambiguous templates that fit either a person or a thing, and templates without PII.
NEUTRAL_TEMPLATES = """{it} was late.|We liked {it} a lot.|Nobody knows {it}.|It is {it}'s turn.|{it} and the rest came.
Of {it} we heard more.|Dann kam {it} wieder.|On parle de {it} ici.|Con {it} todo cambia.|{it}, however, stayed."""
NON_PII_TEMPLATES = """We drove to {town}.|The city of {town} grew.|{town} {product} sold well.|They bought a {product} today.
In {year} it rose by {house} percent.|Order {id} was shipped.|See page {house} of the {product} Manual.
It is released under the {product} Public License, Version {house}.0.|The part {phone} is in stock.
Dear readers, welcome.|Please contact Support.|It ran from {year}-{year} in {town}.|The total is {id} units."""
# Hard negatives: a cue word that often precedes a name appears without one.
FALSE_CUE_TEMPLATES = """Dear all, thank you.|It was dear to us.|A dear friend came.|We sincerely hope so.|With regards to that.
Die Frau ging heim.|Eine Frau sagte es.|Seine Frau war da.|Der Herr kam spät.|El señor de la casa llegó.
La señora dijo eso.|Un monsieur est venu.|It took {house} ms per call."""
# Names that are ordinary words when lowercased.
HOMONYMS = "will may mark bill rose hope long young white black brown green".split()

SYLLABLES = "al an ar be bo ca da el en fi ga ha in jo ka la li ma mi na ne ol pe ra ri sa son ta to ur va wi".split()
STREET_TYPES = "Street Road Avenue Lane Drive Boulevard St".split()
SLOT_TO_KIND = {
    **dict.fromkeys(["first", "last", "full"], "name"),
    **dict.fromkeys(["phone", "id", "country"], "number"),
    **dict.fromkeys(["house", "street", "road"], "address"),
}


def generate_synthetic_examples(
    passages: Sequence[str], count: int, casual: bool = False
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with their PII spans, cycling through ``passages``, which are assumed PII-free.

    If ``casual`` is set, many sentences and names are lowercased.
    """
    rng = random.Random(int(casual))
    return [
        _generate_example(passages[i % len(passages)] if passages else "", rng, casual)
        for i in range(count)
    ]


def _generate_example(
    passage: str, rng: random.Random, casual: bool
) -> tuple[str, list[Span]]:
    slot_values = _generate_slot_values(rng)

    def sample_templates(templates: str, max_count: int) -> list[str]:
        return rng.choices(re.split(r"[|\n]", templates), k=rng.randint(0, max_count))

    positives = sample_templates(INTRODUCTION_TEMPLATES, 2) + sample_templates(
        PII_DETAIL_TEMPLATES, 2
    )
    negatives = sample_templates(NON_PII_TEMPLATES, 3)
    if casual:
        homonym = rng.choice(HOMONYMS)
        negatives += [
            *sample_templates(FALSE_CUE_TEMPLATES, 2),
            f"{homonym.title()} is just the word {homonym} here.",
        ]
    joined_positives = "".join(positives).replace("{full}", "{first}{last}")
    for slot in ("{first}", "{last}", "{phone}", "{town}"):
        (
            positives if slot in joined_positives and slot != "{town}" else negatives
        ).extend(
            template.replace("{it}", slot)
            for template in sample_templates(NEUTRAL_TEMPLATES, 2)
        )
    segments = [
        [(_augment_style(sentence, rng), None)]
        for sentence in re.split(r"(?<=[.!?]) ", passage)
    ]
    for templates, slot_kinds in ((positives, SLOT_TO_KIND), (negatives, {})):
        for template in templates:
            parts = enumerate(re.split(r"[{}]", template))
            labelled_parts = [
                (slot_values[part], slot_kinds.get(part)) if i % 2 else (part, None)
                for i, part in parts
            ]
            labelled_parts = (
                _augment_lowercase(template, labelled_parts, rng)
                if casual
                else labelled_parts
            )
            segments.insert(rng.randint(0, len(segments)), labelled_parts)

    text, spans = "", []
    for segment in segments:
        for part, kind in segment:
            spans += [(kind, len(text), len(text) + len(part))] if kind else []
            text += part
        text += rng.choice("  \n") if text.endswith(".") else "\n"
    return text, spans


def _augment_lowercase(
    template: str, labelled_parts: list[tuple], rng: random.Random
) -> list[tuple]:
    """Randomly lowercase the sentence or just its PII values, unless capitalisation is the only PII signal."""
    prefix = " ".join(re.findall(r"[\w:]+", template.partition("{")[0].lower()))
    if rng.random() < 0.3 or (
        template in INTRODUCTION_TEMPLATES + PII_DETAIL_TEMPLATES
        and not prefix.endswith(CUES)
    ):
        return labelled_parts
    lowercase_all = rng.random() < 0.6
    return [
        (part.lower() if kind or lowercase_all else part, kind)
        for part, kind in labelled_parts
    ]


def _augment_style(sentence: str, rng: random.Random) -> str:
    """Occasionally title-case or uppercase the sentence, or replace it with repeats of its first word.

    This keeps the model from treating every run of capitalised words as a name.
    """
    repeated_word = " ".join([sentence.partition(" ")[0]] * rng.randint(2, 20))
    return rng.choices(
        [sentence, sentence.title(), sentence.upper(), repeated_word], [94, 2, 2, 2]
    )[0]


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(3, 4)))
        return word.upper() if rng.random() < 0.1 else word.title()

    def generate_digits(*formats: str) -> str:
        return re.sub("9", lambda _: str(rng.randint(0, 9)), rng.choice(formats))

    first_name = generate_word()
    last_name = generate_word()
    return {
        "first": first_name,
        "last": last_name,
        "full": f"{first_name} {last_name}",
        "town": generate_word(),
        "product": generate_word(),
        "street": f"{generate_word()} {rng.choice(STREET_TYPES)}",
        "road": f"{generate_word()} Straße",
        "house": str(rng.randint(1, 10 ** rng.randint(1, 4))),
        "year": str(rng.randint(1900, 2030)),
        "country": str(rng.randint(1, 99)),
        "phone": generate_digits(
            "999-999-9999", "999 999 9999", "999.999.9999", "9999 999999", "999-9999"
        ),
        "id": generate_digits("999-99-9999", "999999999", "9999 9999 99", "99999999"),
    }

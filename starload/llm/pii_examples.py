"""Synthetic sentences with labelled PII spans, for training the span model when no annotated data is available.

All values are randomly generated, not taken from real people. Half are hard negatives that resemble PII: prices,
version numbers, dates other than birthdates, and numbers with an invalid check digit. The surrounding text is
mostly pseudo-words, so the model learns formats and context cues rather than a vocabulary.
"""

from __future__ import annotations

import random
import re
import string

from starload.llm.pii_features import MONTHS, luhn_sum

# Placeholders: `#` is a digit, `^` an uppercase letter, `~` a hex digit, and `{name}` an `_ExampleGenerator` method.
# Maps each entity type to (templates, context prefixes). An empty prefix means that no cue is required.
_ENTITY_TEMPLATES = {
    "email": (
        [
            "{user}@{host}",
            "{user}@{word}.{host}",
            "{user} [at] {word} [dot] {suffix}",
            "{user}(at){host}",
            "{user} @ {host}",
        ],
        ["", "", "", "email: ", "write to ", "contact "],
    ),
    "ip": (
        [
            "{byte}.{byte}.{byte}.{byte}",
            "{byte}.{byte}.{byte}.{byte}",
            "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
            "2~~~:~~~::~~~~:~~~",
        ],
        ["", "", "", "IP ", "from host "],
    ),
    "card": (["{card}"], ["", "", "card ", "Visa: "]),
    "phone": (
        [
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## # ## ## ## ##",
            "+## ### #######",
            "0# ## ## ## ##",
            "0### #######",
            "0## #### ####",
            "+###########",
        ],
        ["", "", "", "call ", "Tel. ", "phone: "],
    ),
    "ssn": (["###-##-####"], ["", "SSN ", "social security number: "]),
    "iban": (
        [
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^## #### #### #### #### #### ###",
            "^^####################",
        ],
        ["", "IBAN ", "account: "],
    ),
    "birthdate": (
        ["{date}"],
        [
            "born ",
            "born on ",
            "DOB: ",
            "date of birth: ",
            "né le ",
            "née le ",
            "geboren am ",
            "nacido el ",
            "nacida el ",
        ],
    ),
    "address": (
        [
            "{house} {name} {street}",
            "{house} {name} {name} {street}",
            "{house} rue {name}",
            "Calle {name} {house}",
            "{name} Straße {house}",
        ],
        ["", "", "lives at ", "address: "],
    ),
    "person": (
        [
            "{name}",
            "{name} {name}",
            "{name} {name}",
            "{name} ^. {name}",
            "{name} {name}-{name}",
        ],
        [
            "Mr. ",
            "Mr ",
            "Mrs. ",
            "Ms. ",
            "Miss ",
            "Dr. ",
            "Prof. ",
            "Dear ",
            "my name is ",
            "Name: ",
            "signed, ",
            "contact ",
            "patient ",
            "Dear Mr. ",
            "Dear Ms. ",
            "contact Dr. ",
            "Mme ",
            "Mlle ",
            "Madame ",
            "Monsieur ",
            "je m'appelle ",
            "Herr ",
            "Frau ",
            "Frau Dr. ",
            "mein Name ist ",
            "Sr. ",
            "Sra. ",
            "Señor ",
            "Señora ",
            "me llamo ",
        ],
    ),
}
_HARD_NEGATIVE_TEMPLATES = [
    "{house}",
    "{house} {word}",
    "{house} {name}",
    "{house}. {name} {word}",
    "{name} {house}",
    "{house} {name} {name}",
    "{date}",
    "{date}",
    "on {date}",
    "published {date}",
    "le {date}",
    "am {date}",
    "el {date}",
    "date: {date}",
    "19##",
    "19##-20##",
    "pp. ###-###",
    "##:##",
    "##:##:##",
    "$#,###.##",
    "##.#%",
    "#.#####",
    "# ### ###",
    "(20##)",
    "Version #.#",
    "version #.",
    "v#.##.#",
    "#.#.##",
    "^^ ^^-^^ #.#.",
    "#.#.####.###",
    "##.3##.###.#",
    "#.#.#.#.#",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "order ########",
    "##########",
    "ISBN 978-#-###-#####-#",
    "## ### # ## #### ## # ### ##",
    "#.## #.## #.## #.##",
    "# + ## = ##",
    "^^-####",
    "^^##",
    "{word}#",
    "@{word}",
    "## @ #.##",
    '{word} = "' + "~" * 40 + '"',
    '{word} = "{key}"',
    "{key}",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "~~~~~~~",
    "Dear Sir",
    "Dear Customer",
    "Dear Reader",
    "Contact Us",
    "contact Support",
    "Patient Information",
]
_COMMON_WORDS = "the of and to in is a that for on with at by from de la le et en der die und am el los y que".split()
_ENDINGS = [
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ".\n",
    "\n",
    "!!",
    ";",
    ")",
    " |",
    "***",
]

KINDS = tuple(_ENTITY_TEMPLATES)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate sentences, each paired with its (entity type, start, end) PII spans."""
    generator = _ExampleGenerator(seed)
    return [generator.sentence() for _ in range(count)]


class _ExampleGenerator(random.Random):
    def sentence(self) -> tuple[str, list[tuple[str, int, int]]]:
        text, spans = self.filler(0), []
        for _ in range(self.choice([1, 1, 2])):
            if self.random() < 0.5:
                entity_type = self.choice(KINDS + ("phone", "card"))
                templates, prefixes = _ENTITY_TEMPLATES[entity_type]
                prefix = self.choice(prefixes)
                text += (
                    prefix[:1].upper() + prefix[1:] if self.random() < 0.3 else prefix
                )
                value = self.filled(self.choice(templates))
                spans.append((entity_type, len(text), len(text) + len(value)))
            else:
                value = self.filled(self.choice(_HARD_NEGATIVE_TEMPLATES))
            text += value + self.choice(_ENDINGS)
            if self.random() < 0.1:
                break
            text += " " + self.filler(1)
        return text, spans

    def filler(self, min_words: int) -> str:
        """Generate a few filler words. As in prose, capitalisation mostly follows a full stop."""
        words = [
            self.choice([self.word(), self.choice(_COMMON_WORDS)])
            for _ in range(self.randint(min_words, 4))
        ]
        text = "".join(
            word + self.choice(["", "", "", "", ",", ".", " |"]) + " " for word in words
        )
        if self.random() < 0.05:
            return text.upper()
        return re.sub(
            r"(^|\. )\w" if self.random() < 0.15 else r"\. \w",
            lambda match: match[0].upper(),
            text,
        )

    def filled(self, template: str) -> str:
        alphabets = {
            "#": string.digits,
            "^": string.ascii_uppercase,
            "~": "0123456789abcdef",
        }

        def fill_placeholder(match: re.Match) -> str:
            return (
                getattr(self, match[1])()
                if match[1]
                else self.choice(alphabets[match[0]])
            )

        return re.sub(r"[#^~]|\{(\w+)\}", fill_placeholder, template)

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghklmnprstvz") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def name(self) -> str:
        return (self.word() + self.choice("nrsl")).title()

    def user(self) -> str:
        return self.filled(
            self.choice(
                ["{word}", "{word}.{word}", "{word}.##", "{word}##", "{word}_{word}"]
            )
        )

    def suffix(self) -> str:
        return self.choice(["com", "org", "net", "edu", "fr", "de", "es", "io"])

    def host(self) -> str:
        return self.filled(self.choice(["{word}.{suffix}", "{word}#.{suffix}"]))

    def byte(self) -> str:
        return str(self.randrange(256))

    def house(self) -> str:
        return str(self.randrange(1, 10 ** self.randint(1, 4)))

    def street(self) -> str:
        return self.choice(
            [
                "Street",
                "St",
                "Avenue",
                "Ave",
                "Road",
                "Rd",
                "Lane",
                "Drive",
                "Boulevard",
            ]
        )

    def key(self) -> str:
        return self.filled("~" * self.choice([32, 40])).upper()

    def date(self) -> str:
        year = self.randint(1930, 2025)
        month = self.randint(1, 12)
        day = self.randint(1, 28)
        month_name = MONTHS.split()[month - 1]
        numeric_dates = [
            f"{year}-{month:02}-{day:02}",
            f"{month:02}/{day:02}/{year}",
            f"{day:02}.{month:02}.{year}",
        ]
        return self.choice(
            [
                *numeric_dates,
                f"{day} {month_name} {year}",
                f"{month_name} {day}, {year}",
            ]
        )

    def card(self, error: int = 0) -> str:
        groups = self.choice([(4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4)])
        payload = self.filled("#" * (sum(groups) - 1))
        digits = iter(payload + str((error - luhn_sum(payload + "0")) % 10))
        return self.choice(["", "", " ", "-"]).join(
            "".join(next(digits) for _ in range(size)) for size in groups
        )

    def not_card(self) -> str:
        return self.card(error=self.randint(1, 9))

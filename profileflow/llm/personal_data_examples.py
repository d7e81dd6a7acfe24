"""A small labelled table of made-up sentences with contact data, to train a tagger on.

``[kind]`` stands for a value of that kind, and ``9`` for any digit. No number belongs to anybody.
"""

from __future__ import annotations

import random
import re

# How values of each kind are written.
WRITTEN = {
    "email": [
        "ada@example.com", "jo.nyx99@mail9.example.com", "lea.99@mail.example.com", "ada(at)example.com", "kim (at) example.org",
        "lea [at] example.net", "max.w[at]mail.example.org", "uta (at) example (dot) com",
    ],
    "ip": ["9.9.9.9", "99.99.999.9", "999.99.99.999", "999.999.999.99", "99.999.9.99"],
    "card": [
        "9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999 999999 99999", "999999999999999",
        "9999999999999999",
    ],
    "phone": [
        "+9 (999) 999-9999", "+99 999 9999999", "+99 99 99 99 99 99", "(999) 999-9999", "999-999-9999",
        "+9-999-999-9999", "0999 9999999", "09 99 99 99 99", "+9 (999) 999-9999",
    ],
}

SENTENCES = [
    "Call [phone] after six.",
    "Please write to [email], or ring [phone].",
    "Tel. [phone]\nMail [email]",
    "the card [card] was charged twice",
    "Paid with [card] on 9999-99-99, thanks!",
    "login from [ip] at 99:99",
    "[phone] [ip] was the last caller",
    "and [phone] [card] of the",
    "and then [card] [card] were used",
    "seen [card] [phone] there",
    "as [ip] [phone] wrote",
    "on [ip] [card] it",
    "then [ip] [ip] answered",
    "of [phone] [phone] in",
    "from [email] [card] and",
    "was [card] [email] with",
    "to [phone] [email] now",
    "it was, [card]",
    "which [card]. Then",
    "of it.\n[card], they",
    "we said, [email] it is",
    "so [email]\nBut",
    "and [phone]. After",
    "| [ip] | [phone] | [card] |",
    "Rufen Sie [phone] an, oder schreiben Sie an [email].",
    "Die Karte [card] ist gesperrt.",
    "Der Rechner [ip] antwortet nicht",
    "Appelez le [phone] ou bien [phone].",
    "Votre carte [card], svp !",
    "l'adresse [ip] est bloquée",
    "Llame al [phone] hoy mismo",
    "Su tarjeta [card] no vale; escriba a [email]",
    "Contact: [email] | [phone] | [ip]",
    "WRITE!! TO!! [email]!! OR!! [phone]!! NOW!!",
    "we### met&&& [phone]%%% and*** [card]### there$$$",
    "seen at [ip]*** twice",
    "Licensed under CC BY 9.9. Version 9.9.9 of 9 March 9999.",
    "It costs 99.99 or 9,999 for 99 people in 9999.",
    "On 9999-99-99 at 99:99:99 we counted 999,999,999 of them.",
    "Order 999999 has 99 parts; see page 999 and table 9.9.",
    'key = "9a99be99c9f9999d9" and then some',
    'token = "99be99999e99e99cf99b9d9c9999f9a9"',
    "ISBN 999-9-99-999999-9, 99 pages",
    "In chapters 9.9.9 and 9.9 (see [99] and [9]), 99 %",
    "between 999 and 999 - about 9999 km",
    "follow @someone and @other9 there",
    "ID 99-9999 and room 999, floor 9",
    "the sum 999999 + 9999 = 999999",
    "from 9999 to 9999 they won 9 - 9",
    "999999999999999999999999",
]


def labelled_rows(copies: int = 20, seed: int = 3) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Sentences filled with values: text, and (kind, start, end) of each; ``copies`` of every sentence."""
    rng = random.Random(seed)
    rows = []
    for sentence in SENTENCES * copies:
        text, spans = "", []
        for piece in re.split(r"(\[(?:email|ip|card|phone)\])", sentence):
            if (kind := piece[1:-1]) in WRITTEN:
                piece = rng.choice(WRITTEN[kind])
                spans.append((kind, len(text), len(text) + len(piece)))
            text += re.sub("9", lambda _: str(rng.randint(0, 9)), piece)
        rows.append((text, spans))
    return rows

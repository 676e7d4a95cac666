"""Word lists used by the labelers to classify personal data (PII) candidates."""

from __future__ import annotations

from loadbay.llm.stop_words import STOP_WORDS


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _word_set(
    "alice ana andrea andreas andrew anna anne antonio barbara bob carlos carmen catherine charles christopher claire "
    "daniel david elena elizabeth emily emma francisco françois george hans isabel jacques james jane javier jean "
    "jennifer jessica john joseph josé juan julia jürgen karen klaus laura linda lisa lucía luis manuel maria marie "
    "mary maría matthew michael michel miguel monika nancy nathalie nicolas olivia patricia paul pedro peter petra "
    "philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
SURNAMES = _word_set(
    "anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález "
    "harris hoffmann jackson johnson jones lefebvre leroy lewis lópez martin martínez meyer miller moore moreau müller "
    "pérez robinson rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner walker weber williams "
    "wilson"
)

# Capitalized words that are not part of a person's name.
NON_NAME_WORDS = frozenset(
    word for words in STOP_WORDS.values() for word in words
) | _word_set(
    "airport avenue bank city college commons company corp county foundation gmbh hospital hotel inc institute island "
    "lake license ltd museum new north park public river road saint san school software south square station street "
    "united university"
)

TITLES = _word_set(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx googlemail hotmail icloud live mail orange outlook proton protonmail web yahoo"
)
ROLE_MAILBOXES = _word_set(
    "abuse admin contact example info noreply office postmaster sales support user webmaster"
)
GENERIC_SUFFIXES = _word_set(
    "at au ca ch co com de edu es eu fr gov info io it net nl org uk us"
)

# Card number prefixes of the major card networks.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# International and trunk prefixes for phone numbers.
DIALLING_PREFIXES = ("+", "00", "(0", "0")

IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}

# Keywords that indicate a PII kind when they appear shortly before a candidate.
CONTEXT_KEYWORDS = {
    "email": _word_set("contact correo courriel email kontakt mail mailto reach write"),
    "ip": _word_set("address client connected host ip ipv login server"),
    "card": _word_set(
        "amex card carte credit debit karte kreditkarte mastercard paid payment tarjeta visa"
    ),
    "phone": _word_set(
        "appelez call cell fax handy llame mobile móvil phone reach tel telefon telephone teléfono tél"
    ),
    "national_id": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account bank compte cuenta iban konto transfer"),
    "birth_date": _word_set(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
    ),
    "address": _word_set(
        "address adresse deliver dirección habite live lives living resides ship vive wohnt"
    ),
    "name": TITLES
    | _word_set(
        "appelle author contact dear heiße heißt llamo name named patient regards signed sincerely"
    ),
}

# Keywords that mark the candidate right after them as a non-personal identifier, such as an order number.
NEGATIVE_CONTEXT_KEYWORDS = _word_set(
    "article build chapter code figure invoice isbn item model order part ref reference release section serial sku "
    "ticket tracking version"
)

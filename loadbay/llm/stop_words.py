"""Common stop words, keyed by ISO 639-1 language code."""

from __future__ import annotations

STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that the they this to "
    "was we were which with you".split(),
    "de": "als am auch auf aus bei das dem den der des die ein eine er es für ich im in ist mit nach nicht sich sie "
    "sind und von war wie zu".split(),
    "fr": "à au avec ce dans de des du elle en est et il je la le les ne nous par pas plus pour que qui se sont sur "
    "un une vous".split(),
    "es": "a al como con de del el en es la las le lo los más no o para pero por que se su sus un una y".split(),
}

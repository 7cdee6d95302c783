"""Finds short licence notices in texts: SPDX lines, and grants such as "licensed under the MIT License".

A notice is a grant ("released under", "subject to the terms of", "License:") and the run of
words after it that licence names are made of. The first word that belongs to no name ends
the run, and so does the end of a sentence. Every licence named in the run counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRANT = (
    r"(?:(?<!with a work )\b(?:licen[cs]e[ds]?|released?|(?:re)?distributed?|available|published|provided|offered|covered"
    r"|shared|dedicated|placed|used|copied|modified|modify it|protected)(?: [^ |]+){0,5}? under|\b(?:covered|governed) by"
    r"|\b(?:terms|conditions|provisions) of(?: this)?|\bsubject to|\blicen[cs]e=|\blicen[cs]e osi approved)")
_RUN = (
    r"(?: (?:the|an?|terms|conditions|and|or|of|either|both|dual|same|licen[cs]es?|version|only|any|later|at|your|option"
    r"|v|v?\d+|two|three|four|gnu|general|lesser|library|affero|public|[al]?gpl(?:v\d+)?|mit|expat|x11|isc|apache|software"
    r"|foundation|s|as|published|by|free|documentation|g?fdl|asl|bsd|0bsd|clause|new|revised|simplified|modified|original"
    r"|mozilla|mpl|eclipse|epl|common|development|distribution|cddl|european|union|eupl|cc|cc0|nc|nd|sa|creative|commons"
    r"|attribution|non|noncommercial|commercial|no|noderivs|noderivatives|derivatives|derivs|derivative|works|share|alike"
    r"|sharealike|international|unported|generic|zero|universal|unlicense|zlib|libpng|boost|bsl|wtfpl|artistic|python|psf"
    r"|sil|open|font|ofl)(?![^ |]))++(?! instead)")

_BY = r"(?:cc|(?:creative commons|cc)(?: licen[cs]e)?) (?:by|attribution)"
_NC, _SA, _ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv(?:s|atives|ative works))"
_MORE = rf"(?!{_NC}|{_SA}|{_ND})"
_GPL = r"(?:gpl|general public licen[cs]e)"

#: Licences whose id ends in the version that a notice names; without one, the id has none.
VERSIONED = {
    "Apache": r"(?:apache|asl)", "GPL": rf"(?<!lesser )(?<!library )(?<!affero ){_GPL}",
    "LGPL": rf"(?:lgpl|(?:lesser|library) {_GPL})", "AGPL": rf"(?:agpl|affero {_GPL})",
    "GFDL": r"(?:g?fdl|free documentation licen[cs]e)", "MPL": r"(?:mpl|mozilla public licen[cs]e)",
    "EPL": r"(?:epl|eclipse public licen[cs]e)", "CDDL": r"(?:cddl|common development and distribution licen[cs]e)",
    "EUPL": r"(?:eupl|european union public licen[cs]e)", "Artistic": r"artistic", "OFL": r"(?:ofl|open font licen[cs]e)",
    "BSL": r"(?:bsl|boost(?: software)?)", "CC-BY": _BY + _MORE, "CC-BY-NC": _BY + _NC + _MORE,
    "CC-BY-SA": _BY + _SA + _MORE, "CC-BY-ND": _BY + _ND + _MORE, "CC-BY-NC-SA": _BY + _NC + _SA,
    "CC-BY-NC-ND": _BY + _NC + _ND,
}
#: Licences with one version, or whose names tell the version.
NAMED = {
    "MIT": r"(?:mit|expat)", "ISC": r"isc", "X11": r"(?<!mit )x11", "CC0-1.0": r"(?:cc0|(?:cc|creative commons) zero)",
    "Unlicense": r"unlicense", "Zlib": r"zlib", "WTFPL": r"wtfpl", "0BSD": r"(?:0bsd|(?:0|zero) clause bsd)",
    "PSF-2.0": r"(?:psf|python software foundation)",
    "BSD-2-Clause": r"(?:(?:(?:2|two) clause|simplified) bsd|bsd (?:2|two) clause)",
    "BSD-3-Clause": r"(?:(?:(?:3|three) clause|new|revised|modified) bsd|bsd (?:3|three) clause)",
    "BSD-4-Clause": r"(?:(?:(?:4|four) clause|original) bsd|bsd (?:4|four) clause)",
    "BSD": r"(?<!clause )(?<!simplified )(?<!new )(?<!revised )(?<!modified )(?<!original )bsd(?! (?:\d|two|three|four) clause)",
}
_BEFORE = r"(?:\b(?:version |v)(\d+)(?: (\d+))?(?: only| or (?:any )?later(?: version)?)? of the (?:gnu )?)?"
_AFTER = (r"(?:(?: (?:software|public|licen[cs]e|international|as published by the free software foundation|either|the"
          r"|version))*(?: |(?<=gpl))(?:v ?)?(\d+)(?: (\d+))?(?! clause))?")

#: An SPDX expression; exceptions after WITH aren't licences.
_SPDX = (r"(?i)SPDX-License-Identifier[ \t]*[:=][ \t]*"
         r"([(]*[a-z0-9][a-z0-9.+:-]*[)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[a-z0-9][a-z0-9.+:-]*[)]*)*)")
_HINT = r"(?i)licen[cs]|terms of|subject to|(?:under|by)\s+(?:the\s+|an?\s+)?(?:gnu|[al]?gpl|mit|apache|bsd|mpl|cc0?|creative)\b"


def _plain(text: Column) -> Column:
    """Lower-case words with one space between them, ``|`` between sentences, and ``=`` after a
    "license" that a colon follows."""
    text = F.regexp_replace(text, r"[.!?;][\"')]*\s+(?=\p{Lu})|\n\s*\n|[|=]", " | ")
    text = F.regexp_replace(text, r"(?i)\b(licen[cs]e)[\"']?\s*:(?!:)", "$1= ")
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}|=]+", " "))


def _found(text: Column, pattern: str, spdx: bool) -> Column:
    """Each different match of ``pattern``, with the number of words before it."""
    head = lambda part: F.regexp_replace(F.left(text, F.position(part, text) - 1), r"[^\p{L}\p{N}]+", " ")
    return F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda part: F.struct(
        part.alias("notice"), F.size(F.filter(F.split(head(part), " "), lambda w: w != "")).alias("word"),
        F.lit(spdx).alias("spdx")))


def _granted(run: Column) -> Column:
    """The licences that a run of words names."""
    found = [F.filter(F.array(*[F.when(run.rlike(rf"\b{name}\b"), F.lit(i)) for i, name in NAMED.items()]),
                      lambda x: x.isNotNull())]
    for family, name in VERSIONED.items():
        own = F.lit(rf"{_BEFORE}\b{name}{_AFTER}")
        versions = F.arrays_zip(*[F.regexp_extract_all(run, own, F.lit(i)).alias(f"g{i}") for i in range(1, 5)])
        number = lambda major, minor: F.concat(F.lit(f"{family}-"), major, F.lit("."), F.when(minor == "", "0").otherwise(minor))
        found.append(F.transform(versions, lambda g: F.when(g["g3"] != "", number(g["g3"], g["g4"]))
                                 .when(g["g1"] != "", number(g["g1"], g["g2"])).otherwise(family)))
    return F.array_distinct(F.concat(*found))


def _listed(line: Column) -> Column:
    """The licences of an SPDX line, known ones in their usual case."""
    known = F.create_map(*[F.lit(x) for i in NAMED for x in (i.lower(), i)])
    ids = F.regexp_replace(F.regexp_extract(line, _SPDX, 1), r"(?i)\s+WITH\s+[^\s)]+|[()]", "")
    plain = lambda x: F.regexp_replace(x, r"(?i)(?:-only|-or-later)?[.:+-]*$", "")
    return F.transform(F.split(ids, r"(?i)\s+(?:AND|OR)\s+"), lambda x: F.coalesce(known[F.lower(plain(x))], plain(x)))


def find_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, license, word`` for each licence that a notice in ``docs(doc_id, text)`` names.

    ``word`` is the number of the notice's first word. Licences have their SPDX ids, without
    "-only" or "-or-later"; an SPDX line may also name licences that are not known here.
    """
    text = F.col("text").cast("string")
    return (docs.where(text.rlike(_HINT)).select("doc_id", text.alias("text"), _plain(text).alias("plain"))
            .select("doc_id", F.explode(F.concat(_found(F.col("plain"), _GRANT + _RUN, False),
                                                 _found(F.col("text"), _SPDX, True))).alias("f")).select("doc_id", "f.*")
            .withColumn("run", F.regexp_extract("notice", f"^{_GRANT}({_RUN})$", 1))
            .select("doc_id", "word", F.explode(F.when(F.col("spdx"), _listed(F.col("notice"))).otherwise(_granted(F.col("run"))))
                    .alias("license")).select("doc_id", "license", "word"))

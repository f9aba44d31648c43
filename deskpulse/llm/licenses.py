"""Licence notices in documents, recognised sentence by sentence.

Texts are normalised, and known licence sentences are looked for between
sentence ends, however their lines are wrapped.  A document thereby becomes a
sequence of sentence identifiers, and a licence is found where the identifiers
its rule lists follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence (`#` stands for its version), whether it allows commercial use without copyleft, and the names that notices
#: and SPDX lines give it.  Names and sentences are patterns of the normal form: letters and digits in lower case,
#: single spaces, version numbers as `#`.
LICENSES: dict[str, tuple[bool, str]] = {
    "MIT": (True, "mit"),
    "ISC": (True, "isc"),
    "BSD": (True, "bsd(?: # clause)?|# clause bsd"),
    "Apache-#": (True, "apache(?: license)?(?: version)? #"),
    "BSL-#": (True, "(?:bsl|boost software license)(?: version)? #"),
    "Zlib": (True, "zlib"),
    "Unlicense": (True, "unlicense"),
    "CC0-#": (True, "(?:cc0|creative commons zero)(?: v)? #(?: universal)?"),
    "CC-BY-#": (True, "(?:cc by|creative commons attribution) #(?: international| unported| generic)?"),
    "CC-BY-SA-#": (False, "(?:cc by sa|creative commons attribution sharealike) #(?: international| unported| generic)?"),
    "CC-BY-NC-#": (False, "(?:cc by nc|creative commons attribution noncommercial) #(?: international| unported| generic)?"),
    "MPL-#": (False, "(?:mpl|mozilla public license)(?: version| v)? #"),
    "EPL-#": (False, "(?:epl|eclipse public license)(?: version| v)? #"),
    "GPL-#": (False, "(?:gpl|gnu gpl|gnu general public license)(?: version)? #(?: only| or later)?"),
    "LGPL-#": (False, "(?:lgpl|gnu lgpl|gnu (?:lesser|library) general public license)(?: version)? #(?: only| or later)?"),
    "AGPL-#": (False, "(?:agpl|gnu agpl|gnu affero general public license)(?: version)? #(?: only| or later)?"),
}

#: What comes before a licence's name in a notice of one sentence.
NOTICE = (
    "(?:(?:this|the|all) (?:source )?[a-z]+ (?:is|are) )?(?:licensed|released|distributed|published|(?:made )?available) "
    "under (?:the terms of )?(?:the |an? )?"
)

SPDX = "spdx license identifier "

#: Sentences of the licences' own texts.
SENTENCES: dict[str, str] = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction(?: including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and "
    "to permit persons to whom the software is furnished to do so subject to the following conditions)?",
    "mit-notice": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be "
    "included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "apache-title": "apache license version # january #(?: https? www apache org licenses)?",
    "apache-use": "(?:licensed|the asf licenses this file to you) under the apache license version # the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "boost-title": "boost software license version # august 17th #",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
    "software and accompanying documentation covered by this license the software to use reproduce display distribute "
    "execute and transmit the software and to prepare derivative works of the software and to permit third parties to "
    "whom the software is furnished to do so all subject to the following",
    "zlib-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-liability": "in no event will the authors be held liable for any damages arising from the use of this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications "
    "and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "unlicense-grant": "anyone is free to copy modify publish use compile sell or distribute this software either in source "
    "code form or as a compiled binary for any purpose commercial or non commercial and by any means",
    "cc0-title": "cc0 # universal",
    "mpl-title": "mozilla public license version #",
    "mpl-use": "this source code form is subject to the terms of the mozilla public license v #|"
    "the contents of this file are subject to the mozilla public license version # the license",
    "epl-title": "eclipse public license v #",
    "epl-use": "(?:this program and the accompanying materials|all rights reserved this program and the accompanying materials) "
    "are made available under the terms of the eclipse public license(?: v)? #"
    "(?: which (?:accompanies this distribution|is available at)[^|]*)?",
}
for _id, _name in {"gpl": "gnu", "lgpl": "gnu (?:lesser|library)", "agpl": "gnu affero"}.items():
    SENTENCES |= {
        f"{_id}-title": f"{_name} general public license version #(?: #)? [a-z]+ #",
        f"{_id}-redistribute": "(?:this (?:program|library|software) is free software )?you can redistribute it and or modify "
        f"it under the terms of the {_name} general public license(?: version #)? as published by the free software "
        "foundation(?: (?:either )?version #(?: of the license)?(?: or at your option any later version)?)?",
        f"{_id}-copy": f"you should have received a copy of the {_name} general public license along with this "
        "(?:program|library|software)",
    }


def _named(license: str) -> str:
    """Identifier of the sentences that name a licence."""
    return f"{license.removesuffix('-#').lower()}-named"


SENTENCES |= {_named(license): f"(?:{NOTICE}|{SPDX})(?:{name})(?: license)?" for license, (_, name) in LICENSES.items()}

#: Licence and the sentences that grant it, in order.
RULES: list[tuple[str, list[str]]] = [
    *[(license, [_named(license)]) for license in LICENSES],
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-terms"]),
    ("Apache-#", ["apache-title"]),
    ("Apache-#", ["apache-use"]),
    ("BSL-#", ["boost-title"]),
    ("BSL-#", ["boost-grant"]),
    ("Zlib", ["zlib-warranty", "zlib-liability", "zlib-grant"]),
    ("Unlicense", ["unlicense-domain"]),
    ("CC0-#", ["cc0-title"]),
    ("MPL-#", ["mpl-title"]),
    ("MPL-#", ["mpl-use"]),
    ("EPL-#", ["epl-title"]),
    ("EPL-#", ["epl-use"]),
    *[(f"{name}-#", [f"{name.lower()}-{sentence}"]) for name in ("GPL", "LGPL", "AGPL") for sentence in ("title", "redistribute")],
]


def normal_form(text: Column) -> Column:
    """Lower case, `#` before version numbers, sentence ends as `|`, everything else that is no letter or digit as one space.

    Sentences end after `.`, `!`, `?`, `;` or `:` before white space, at line
    breaks unless the next line goes on with a small letter, and at the end
    of an SPDX line.  Each licence that an SPDX line joins gets a line of its own.
    """
    ended = F.regexp_replace(
        F.translate(text, "#|", "  "),
        r"(?<=[.!?;:])\s+|\n(?:(?![^\p{L}\p{N}\n]*\p{Ll})|(?<=SPDX-License-Identifier:[^\n]{0,500}\n))", "|",
    )
    versions = F.regexp_replace(F.lower(ended), r"(?<![\p{L}\d])v?(\d+(?:\.\d+)*)(?![\p{L}\d])", "#$1")
    spaced = F.regexp_replace(versions, r"(?:[^\p{L}\p{N}#|.]|\.(?!\d)|(?<!\d)\.)+", " ")
    sentences = F.trim(F.regexp_replace(spaced, r" ?\|[ |]*", "|"))
    joined = F.regexp_replace(sentences, f" (?:and|or(?! later)|with) (?<=(?<![^|]){SPDX.strip()}[ |][^|]{{0,500}})", f"|{SPDX}")
    return F.when(F.contains(text, F.lit("SPDX")), joined).otherwise(sentences)


def known_sentences(text: Column) -> Column:
    """Known sentences in a text, in text order: name and version (the first one given, '' without any).

    A known sentence begins and ends at sentence ends; those inside it don't
    matter, as wrapped lines and punctuation differ between copies.
    """
    patterns = {name: f"(?:{sentence})".replace(" ", "[ |]").replace("#", r"#[\d.]+") for name, sentence in SENTENCES.items()}
    found = F.regexp_extract_all(normal_form(text), F.lit(f"(?<![^|])(?:{'|'.join(patterns.values())})(?![^|])"), F.lit(0))

    def described(sentence: Column) -> Column:
        name = F.coalesce(*[F.when(sentence.rlike(f"^{pattern}$"), F.lit(name)) for name, pattern in patterns.items()])
        version = F.regexp_extract(sentence, r"#([\d.]+)", 1)
        return F.struct(name.alias("name"), F.when(version.rlike(r"^\d+$"), F.concat(version, F.lit(".0"))).otherwise(version).alias("version"))

    return F.transform(found, described)


def _granted(sequence: Column, license: str, sentences: list[str]) -> Column:
    """Names of the licence, with the versions given, wherever its sentences follow each other in `sequence`."""
    first, *rest = sentences
    pattern = f"(?<= ){first}@(\\S*)" + "".join(rf" {name}@\S*" for name in rest) + "(?= )"
    versions = F.regexp_extract_all(sequence, F.lit(pattern), F.lit(1))
    base = license.removesuffix("-#")
    if base == license:
        return F.when(F.size(versions) > 0, F.array(F.lit(license))).otherwise(F.array().cast("array<string>"))
    return F.transform(versions, lambda v: F.when(v == "", F.lit(base)).otherwise(F.concat(F.lit(f"{base}-"), v)))


def find_licenses(docs: DataFrame, text: str) -> DataFrame:
    """Add license_sentences, licenses and permissive to `docs`.

    license_sentences lists the identifiers of known sentences in text order,
    licenses the licences whose rules match consecutive identifiers, each
    once in order of their names, such as `MIT` or `GPL-3.0`, and permissive
    whether all of them allow commercial use without copyleft (null without a
    licence).  An SPDX line may join several licences; those not known are passed over.  Null and empty
    texts have empty lists.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("license_sentences", "licenses", "permissive")]
    identified = F.coalesce(known_sentences(F.col(text)), F.array().cast("array<struct<name:string,version:string>>"))
    found = docs.select(F.struct(*kept).alias("_doc"), identified.alias("_known"))
    listed = F.array_join(F.transform("_known", lambda s: F.concat(s["name"], F.lit("@"), s["version"])), " ")
    found = found.select("_doc", F.col("_known.name").alias("license_sentences"), F.concat(F.lit(" "), listed, F.lit(" ")).alias("_sequence"))

    def named(rules: list[tuple[str, list[str]]]) -> Column:
        granted = F.flatten(F.array(*[_granted(F.col("_sequence"), license, sentences) for license, sentences in rules]))
        return F.when(F.size("license_sentences") > 0, granted).otherwise(F.array().cast("array<string>"))

    free = named([rule for rule in RULES if LICENSES[rule[0]][0]])
    bound = named([rule for rule in RULES if not LICENSES[rule[0]][0]])
    matched = found.withColumn("_free", free).withColumn("_bound", bound)
    licenses = F.array_sort(F.array_distinct(F.concat("_free", "_bound")))
    return matched.select(
        "_doc.*", "license_sentences", licenses.alias("licenses"),
        F.when(F.size("_bound") > 0, F.lit(False)).when(F.size("_free") > 0, F.lit(True)).alias("permissive"),
    )

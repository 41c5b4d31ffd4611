"""Find license notices in texts with ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Places are gathered in lists of this length.
BLOCK = 100

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label: regex of the license's names, in lower-case words with one space between them.
#: "V" is an optional "version"; "license" is also found as "licence".
NAMES = {
    "0bsd": r"0bsd|zero clause bsd(?: license)?|bsd zero clause",
    "aal": r"attribution assurance license",
    "abstyles": r"abstyles license",
    "adobe-glyph": r"adobe glyph list license",
    "afl-3.0": r"academic free license(?: v(?:ersion)? ?3(?: 0)?)?|afl 3 0",
    "agpl": r"(?:gnu )?affero general public license|(?:gnu )?agpl",
    "agpl-1.0": r"affero general public license V1(?: 0)?|agpl ?V1 0",
    "agpl-3.0": r"(?:gnu )?affero general public license V3(?: 0)?|agpl ?V3(?: 0)?",
    "aladdin": r"aladdin free public license",
    "apache": r"apache (?:software )?license",
    "apache-1.0": r"apache (?:software )?license V1 0|apache V1 0",
    "apache-1.1": r"apache (?:software )?license V1 1|apache V1 1",
    "apache-2.0": r"apache (?:software )?license V2(?: 0)?|apache V2 0|apache2|asl V2 0",
    "apsl": r"apple public source license(?: V[12](?: [012])?)?|apsl ?V[12] [012]",
    "artistic-1.0": r"(?:perl )?artistic license V1(?: 0)?|artistic 1 0",
    "artistic-2.0": r"(?:perl )?artistic license(?: 2(?: 0)?)?|artistic 2 0",
    "beerware": r"beer ?ware license|beerware",
    "bittorrent": r"bittorrent open source license",
    "blueoak-1.0.0": r"blue oak model license",
    "bsd": r"bsd(?: style)? license",
    "bsd-1-clause": r"(?:1 clause|one clause) bsd(?: license)?|bsd 1 clause(?: license)?",
    "bsd-2-clause": r"(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd 2 clause(?: license)?",
    "bsd-3-clause": r"(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause(?: license)?",
    "bsd-3-clause-clear": r"clear bsd license|bsd 3 clause clear",
    "bsd-4-clause": r"(?:original|4 clause|four clause) bsd(?: license)?|bsd 4 clause(?: license)?",
    "bsd-patent": r"bsd(?: 2 clause)? plus patent(?: license)?",
    "bsl-1.0": r"boost software license|bsl 1 0",
    "busl-1.1": r"business source license|busl 1 1",
    "bzip2": r"bzip2 license",
    "caldera": r"caldera license",
    "catosl": r"computer associates trusted open source license",
    "cc": r"creative commons license",
    "cc-by": r"cc by(?: [1-4] [05])?|creative commons attribution(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: license)?",
    "cc-by-nc": r"cc by nc(?: [1-4] [05])?|creative commons attribution non ?commercial(?: [1-4] [05])?",
    "cc-by-nc-nd": r"cc by nc nd(?: [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?",
    "cc-by-nc-sa": r"cc by nc sa(?: [1-4] [05])?|creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?",
    "cc-by-nd": r"cc by nd(?: [1-4] [05])?|creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?",
    "cc-by-sa": r"cc by sa(?: [1-4] [05])?|creative commons attribution share ?alike(?: [1-4] [05])?",
    "cc0-1.0": r"cc0(?: 1 0)?|creative commons zero|cc zero",
    "cddl": r"common development and distribution license|cddl(?: 1 [01])?",
    "cdla-permissive": r"community data license agreement permissive|cdla permissive",
    "cdla-sharing": r"community data license agreement sharing|cdla sharing",
    "cecill": r"cecill(?: free software)? license|cecill V[12] [01]",
    "cecill-b": r"cecill b",
    "cecill-c": r"cecill c",
    "cern-ohl": r"cern open hardware license|cern ohl",
    "clartistic": r"clarified artistic license",
    "condor": r"condor public license",
    "copyfree": r"copyfree license",
    "cpal-1.0": r"common public attribution license|cpal 1 0",
    "cpl-1.0": r"common public license|cpl 1 0",
    "cua-opl": r"cua office public license",
    "curl": r"curl license",
    "d-fsl": r"deutsche freie software lizenz",
    "ecl-2.0": r"educational community license|ecl 2 0",
    "ecos": r"ecos license",
    "efl": r"eiffel forum license",
    "elastic-2.0": r"elastic license(?: 2(?: 0)?)?",
    "entessa": r"entessa public license",
    "epl-1.0": r"eclipse public license V1(?: 0)?|epl ?V1 0",
    "epl-2.0": r"eclipse public license V2(?: 0)?|epl ?V2 0",
    "eudatagrid": r"eu datagrid software license",
    "eupl": r"european union public licen[cs]e|eupl(?: 1 [12])?",
    "fair": r"fair license",
    "fdl": r"gnu free documentation license|gfdl(?: 1 [123])?",
    "frameworx": r"frameworx open license",
    "free-art": r"free art license|licence art libre",
    "freetype": r"freetype (?:project )?license",
    "fsl": r"functional source license",
    "gpl": r"(?:gnu )?general public license|(?:gnu )?gpl",
    "gpl-1.0": r"(?:gnu )?general public license V1(?: 0)?|(?:gnu )?gpl ?V1(?: 0)?",
    "gpl-2.0": r"(?:gnu )?general public license V2(?: 0)?|(?:gnu )?gpl ?V2(?: 0)?",
    "gpl-3.0": r"(?:gnu )?general public license V3(?: 0)?|(?:gnu )?gpl ?V3(?: 0)?",
    "hippocratic": r"hippocratic license",
    "hpnd": r"historical permission notice and disclaimer",
    "icu": r"icu license",
    "ijg": r"independent jpeg group license",
    "imagemagick": r"imagemagick license",
    "intel": r"intel open source license",
    "ipa": r"ipa font license",
    "ipl-1.0": r"ibm public license",
    "isc": r"isc license|internet systems consortium license",
    "jasper": r"jasper license",
    "json": r"json license",
    "latex2e": r"latex2e license",
    "lgpl": r"(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl",
    "lgpl-2.0": r"(?:gnu )?library general public license V2(?: 0)?|(?:gnu )?lgpl ?V2(?: 0)?",
    "lgpl-2.1": r"(?:gnu )?(?:lesser|library) general public license V2 1|(?:gnu )?lgpl ?V2 1",
    "lgpl-3.0": r"(?:gnu )?lesser general public license V3(?: 0)?|(?:gnu )?lgpl ?V3(?: 0)?",
    "libpng": r"libpng license",
    "libtiff": r"libtiff license",
    "liliq": r"licence libre du quebec",
    "llama": r"llama(?: [234](?: [123])?)? community license",
    "lppl": r"latex project public license|lppl(?: 1 3c?)?",
    "lucent": r"lucent public license",
    "mirros": r"miros license",
    "mit": r"mit license|expat license|x11 license",
    "mit-0": r"mit no attribution|mit 0",
    "motosoto": r"motosoto license",
    "mpl": r"mozilla public license",
    "mpl-1.0": r"mozilla public license V1 0|mpl ?V1 0",
    "mpl-1.1": r"mozilla public license V1 1|mpl ?V1 1",
    "mpl-2.0": r"mozilla public license V2(?: 0)?|mpl ?V2(?: 0)?",
    "ms-lpl": r"microsoft limited public license|ms lpl",
    "ms-pl": r"microsoft public license|ms pl",
    "ms-rl": r"microsoft reciprocal license|ms rl",
    "mulan-psl": r"mulan (?:permissive software|psl) license|mulan psl",
    "multics": r"multics license",
    "nasa": r"nasa open source agreement",
    "naumen": r"naumen public license",
    "ncsa": r"(?:university of illinois )?ncsa open source license",
    "netcdf": r"netcdf license",
    "nethack": r"nethack general public license",
    "nokia": r"nokia open source license",
    "nosl": r"netizen open source license",
    "npl": r"netscape public license",
    "ntp": r"ntp license",
    "oclc": r"oclc research public license",
    "odbl": r"open (?:data commons open )?database license|odbl(?: 1 0)?",
    "odc-by": r"open data commons attribution license|odc by",
    "ofl-1.1": r"(?:sil )?open font license|ofl 1 1",
    "ogl": r"open government license|ogl uk",
    "ogtsl": r"open group test suite license",
    "oldap": r"openldap public license|open ldap public license",
    "openssl": r"openssl license",
    "opl": r"open publication license|open content license",
    "osl": r"open software license",
    "osl-3.0": r"open software license V3(?: 0)?|osl V3 0",
    "parity": r"parity public license",
    "pddl": r"public domain dedication and license|pddl(?: 1 0)?",
    "phil-bunk": r"bahyph license",
    "php": r"php license(?: 3 0[01]?)?",
    "plexus": r"plexus classworlds license",
    "polyform-nc": r"polyform noncommercial license",
    "polyform-sb": r"polyform small business license",
    "postgresql": r"postgresql license",
    "prosperity": r"prosperity public license",
    "psf-2.0": r"(?:python software foundation|psf) license(?: 2(?: 0)?)?",
    "public-domain": r"(?:in|into|to) the public domain|public domain dedication",
    "python-2.0": r"python license(?: 2 0)?|cnri python license",
    "qpl": r"q public license|qt public license",
    "rail": r"openrail(?: m)?(?: license)?|open rail(?: m)?(?: license)?|responsible ai license",
    "rpl": r"reciprocal public license",
    "rpsl": r"realnetworks public source license",
    "rscpl": r"ricoh source code public license",
    "ruby": r"ruby license",
    "scea": r"scea shared source license",
    "sgi-b": r"sgi free software license",
    "simpl": r"simple public license",
    "sissl": r"sun industry standards source license",
    "sleepycat": r"sleepycat license",
    "spl": r"sun public license",
    "sspl-1.0": r"server side public license|sspl(?: v?1)?",
    "sugarcrm": r"sugarcrm public license",
    "tcl": r"tcl tk license|tcl license",
    "torque": r"torque software license",
    "unicode": r"unicode (?:data files and software )?license(?: agreement)?",
    "unlicense": r"unlicense|unlicensed free software",
    "upl-1.0": r"universal permissive license|upl 1 0",
    "vim": r"vim license",
    "vovida": r"vovida software license",
    "vsl": r"vovida software license V1 0",
    "w3c": r"w3c software (?:notice and )?license",
    "watcom": r"sybase open watcom public license",
    "wtfpl": r"do what the fuck you want to public license|wtfpl",
    "wxwindows": r"wx ?windows library license",
    "xfree86": r"xfree86 license",
    "xnet": r"x net license",
    "yahoo": r"yahoo public license",
    "zed": r"zed license",
    "zend": r"zend (?:engine )?license",
    "zimbra": r"zimbra public license",
    "zlib": r"zlib(?: libpng)? license",
    "zpl-2.1": r"zope public license|zpl 2 1",
}

#: Names that are also common words and count only after a grant or tag, with their labels.
SHORT_NAMES = {"apache": "apache", "artistic": "artistic-2.0", "bsd": "bsd", "isc": "isc", "mit": "mit", "mpl": "mpl", "epl": "epl-2.0", "zlib": "zlib"}

#: Label: a sentence that only this license's own text holds.
TEXTS = {
    "agpl": r"gnu affero general public license as published by the free software foundation",
    "agpl-3.0": r"remote network interaction use with the gnu general public license",
    "apache-1.1": r"products derived from this software may not be called apache nor may apache appear in their name",
    "apache-2.0": r"you may not use this file except in compliance with the license",
    "artistic-2.0": r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed the license establishes",
    "beerware": r"as long as you retain this notice you can do whatever you want with this stuff",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-2-clause": r"the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted",
    "bsd-3-clause": r"neither the name of(?: \S+){1,12} nor the names of (?:its|their|other) contributors may be used to endorse",
    "bsd-4-clause": r"all advertising materials mentioning features or use of this software must display",
    "bsl-1.0": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "busl-1.1": r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use",
    "cc-by": r"this work is licensed under (?:a|the) creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)? license",
    "cc0-1.0": r"to the extent possible under law(?: \S+){1,12} waived all copyright",
    "cddl": r"the contents of this file are subject to the terms of the common development and distribution license",
    "curl": r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "elastic-2.0": r"you may not provide the software to third parties as a hosted or managed service",
    "epl-1.0": r"the accompanying programs? is provided under the terms of this eclipse public license",
    "epl-2.0": r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: V2 0)?",
    "eupl": r"licensed under the eupl(?: V1 [12])?",
    "fair": r"usage of the works is permitted provided that this instrument is retained with the works",
    "fdl": r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
    "gpl": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "gpl-2.0": r"gnu general public license as published by the free software foundation (?:either )?V2",
    "gpl-3.0": r"gnu general public license as published by the free software foundation (?:either )?V3",
    "isc": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "json": r"the software shall be used for good not evil",
    "lgpl": r"this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license",
    "lgpl-2.1": r"gnu lesser general public license as published by the free software foundation (?:either )?V2 1",
    "lgpl-3.0": r"gnu lesser general public license as published by the free software foundation (?:either )?V3",
    "mit": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-1.1": r"the contents of this file are subject to the mozilla public license",
    "mpl-2.0": r"this source code form is subject to the terms of the mozilla public license",
    "ncsa": r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimers in the documentation",
    "ofl-1.1": r"the font software may be sold as part of a larger software package",
    "openssl": r"this product includes software developed by the openssl project",
    "php": r"this product includes php software freely available from",
    "postgresql": r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
    "proprietary": r"all rights reserved(?: unauthorized (?:copying|use|reproduction)(?: \S+){0,12} (?:strictly )?prohibited)?",
    "public-domain": r"the author disclaims copyright to this source code",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "wtfpl": r"you just do what the fuck you want to",
    "zlib": r"altered source versions must be plainly marked as such",
}

#: Parts that many signatures share; looking for one of these is looking for all of them.
ROOTS = ["licen", "gpl", "creative commons", "cc by", "public domain", "permission", "redistribut", "terms of"]
_GRANT = r"(?:(?:licensed|released|distributed|available|published|provided|covered) (?:to you )?(?:under|by)|subject to|under the terms of)(?: the)?(?: terms of)?(?: the)? "
_UNDER = r"(?:(?:licensed|released|distributed|available|published|provided|covered) under|under the terms of)(?: the)?(?: terms of)?(?: the)? "
_TAG = r"(?:spdx license identifier|license|licence) "
#: how sure a rule of each priority is: a bare name, a grant or tag, the license's own text
CERTAINTY = [0.5, 0.9, 1.0]


def rules() -> list[tuple[str, int, list[str], str]]:
    """(label, priority, keywords, regex) of every signature, in order.

    Every match has one of the keywords.  A name's priority is that of the name alone; a
    grant or tag before it raises it."""
    spelled = lambda pattern: pattern.replace("V", "(?:v |v|version )?").replace("license", "licen[cs]e")
    found = [(label, 2, spelled(text)) for label, text in TEXTS.items()] + [(label, 0, spelled(name)) for label, name in NAMES.items()]
    short = [(label, 1, [f"under {name} ", f"under the {name} ", "terms of", "licen"], f"(?:{_UNDER}|{_TAG}){name}") for name, label in SHORT_NAMES.items()]
    return [(label, priority, needed(pattern), pattern) for label, priority, pattern in found] + short


def needed(pattern: str) -> list[str]:
    """For each alternative of a regex of whole words, the longest text that all its
    matches have, with the spaces around them."""
    group = re.compile(r"\([^()]*\)(?:[?*+]|\{[\d,]+\})?")
    while group.search(pattern):
        pattern = group.sub("\n", pattern)
    plain = re.sub(r"\[[^]]*\]\??|\\S\+|.\?", "\n", pattern)
    return sorted({max(f" {part} ".split("\n"), key=len) for part in plain.split("|")})


def keywords() -> list[str]:
    """A text without any of these has no phrase and no notice."""
    every = {k for rule in rules() for k in rule[2]} | set(PHRASES)
    every = {next((root for root in ROOTS if root in k), k) for k in every}
    return sorted(k for k in every if not any(other in k for other in every - {k}))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _listed(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step(state, item)`` gives for each item besides the next state, nulls left out.

    Appending copies a list, so places go to short lists first and a text with thousands of
    notices takes time in proportion."""
    short = F.array().cast(f"array<{kind}>")

    def append(seen: Column, item: Column) -> Column:
        following, found = step(seen["state"], item)
        return F.struct(following.alias("state"), F.when(found.isNull(), seen["found"]).otherwise(F.array_append(seen["found"], found)).alias("found"))

    def block(every: Column, seen: Column, i: Column) -> Column:
        return F.aggregate(
            F.slice(every, i, F.lit(BLOCK)),
            F.struct(seen["state"].alias("state"), short.alias("found")),
            append,
            lambda last: F.struct(last["state"].alias("state"), F.array_append(seen["lists"], last["found"]).alias("lists")),
        )

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("lists"))
    # the list of one list binds the items, which are worked out once and not for each block
    whole = F.transform(
        F.array(items),
        lambda every: F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK)), start, lambda seen, i: block(every, seen, i), lambda seen: F.flatten(seen["lists"])),
    )
    return F.get(whole, F.lit(0))


def _places(words: Column, pattern: Column) -> Column:
    """(start, end, found) in words of every match, from text with a space around each word."""
    whole = F.concat(F.lit(r"(?s)\G(.*? )("), pattern, F.lit(")(?= )"))
    pairs = F.arrays_zip(F.regexp_extract_all(words, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(words, whole, F.lit(2)).alias("found"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + _spaces(pair["gap"])
        end = start + _spaces(pair["found"])
        return end, F.struct(start.alias("start"), (end + 1).alias("end"), pair["found"].alias("found"))

    return _listed(pairs, F.lit(-1), "struct<start:int,end:int,found:string>", step)


def _not_contained(places: Column) -> Column:
    """Drop places that lie inside an earlier or longer one of the same or a higher priority."""
    ordered = F.array_sort(F.transform(places, lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("minus_end"), (-p["priority"]).alias("minus_priority"), p["rule"].alias("rule"), p["label"].alias("label"))))

    def step(ends: Column, p: Column) -> tuple[Column, Column]:
        end, priority = -p["minus_end"], -p["minus_priority"]
        place = F.struct(p["label"].alias("label"), priority.alias("priority"), p["start"].alias("start"), end.alias("end"))
        # an end of one priority also covers all lower ones
        following = F.transform(ends, lambda e, i: F.when(i <= priority, F.greatest(e, end)).otherwise(e))
        return following, F.when(F.get(ends, priority) < end, place)

    return _listed(ordered, F.array(*[F.lit(0)] * len(CERTAINTY)), "struct<label:string,priority:int,start:int,end:int>", step)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """List the license notices of each text.

    Texts are held against :func:`rules` as lower-case words (A-Z lower-cased; ASCII other
    than letters and digits parts words).  Only texts with one of :func:`keywords` are looked
    at, and of the rules only those with a keyword of their own in the text.  Where
    detections overlap, one that lies inside another of the same or a higher priority
    goes; rules stand in order, so the first wins a tie.

    Returns per input row: ``doc_id``, ``n_words``, ``phrases`` (every place of
    :data:`PHRASES`) and ``notices`` (label, priority, start, end), in words from 0.  Null
    and empty texts have none.  Everything is a SQL expression on one row, so nothing is
    shuffled.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.translate(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "), letters, letters.lower())
    rows = rows.select(
        "doc_id",
        F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        F.concat(F.lit(" "), F.trim(words), F.lit(" ")).alias("words"),
    )
    likely = reduce(or_, [F.contains("words", F.lit(keyword)) for keyword in keywords()])
    rows = rows.withColumn("words", F.when(likely, F.col("words")))
    table = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(r[0]).alias("label"), F.lit(r[1]).alias("priority"), F.array(*map(F.lit, r[2])).alias("keywords"), F.lit(r[3]).alias("pattern")) for i, r in enumerate(rules())])
    close = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("words"), k)) & F.rlike(F.col("words"), F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    found = F.flatten(
        F.transform(
            close,
            lambda r: F.transform(
                _places(F.col("words"), F.when(r["priority"] > 0, r["pattern"]).otherwise(F.concat(F.lit(f"(?:{_GRANT}|{_TAG})?(?:"), r["pattern"], F.lit(")")))),
                lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.greatest(r["priority"], p["found"].rlike(f"^(?:{_GRANT}|{_TAG})").cast("int")).alias("priority"), r["rule"].alias("rule"), r["label"].alias("label")),
            ),
        )
    )
    rows = rows.withColumn("phrases", F.when(F.col("words").isNotNull(), _places(F.col("words"), F.lit("|".join(PHRASES)))))
    rows = rows.withColumn("found", F.when(F.col("words").isNotNull(), found)).withColumn("notices", _not_contained(F.col("found")))
    return rows.select("doc_id", "n_words", *[F.coalesce(F.col(c), F.array().cast(rows.schema[c].dataType)).alias(c) for c in ("phrases", "notices")])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the license notices in each document, with the places of the plainest phrases."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    phrases = F.transform("phrases", lambda p: F.element_at(label, p["found"]))
    certainty = F.array(*map(F.lit, CERTAINTY))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.get("phrases", F.lit(0))["start"].cast("long").alias("first_word"),
        F.get("phrases", F.size("phrases") - 1)["start"].cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases, F.transform("notices", lambda n: n["label"]))), ",").alias("labels"),
        F.greatest(F.array_max(F.transform("notices", lambda n: F.get(certainty, n["priority"]))), F.when(F.size("phrases") > 0, CERTAINTY[0]).otherwise(0.0)).alias("score"),
    )

"""Licenses in texts by ordered signature rules.

Texts are brought to a plain form: lower-case words with one blank between
them.  Keywords decide which rules look at a text at all; each rule is a regular
expression over whole words.  Where detections overlap, one that lies inside
another is dropped, and of two at the same place the earlier rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.work import match_places, stored
from touchline.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OFFERED = "(?:released|distributed|available|published|covered|governed)"


@dataclass(frozen=True)
class LicenseRule:
    label: str
    keyword: str  # must stand in the text before the expression is tried
    pattern: str
    score: float
    base: bool = False  # base rules always report every place
    cue: str = ""  # an expression that the lower-case text matches wherever the rule does; an empty one fits any text


BASE = (LicenseRule("mit", "mit license", "mit license", 0.9, True, "licen"),
        LicenseRule("apache", "apache license", "apache license", 0.9, True, "licen"),
        LicenseRule("gpl", "general public license", "general public license", 0.9, True, "licen"))

# Label, keyword and name (a regular expression over lower-case words) of each license.
NAMES = """
agpl-3.0; affero; (?:gnu )?affero general public license(?: version)? v?3
agpl-1.0; affero; affero general public license(?: version)? v?1
lgpl-2.1; lesser; (?:gnu )?lesser general public license(?: version)? v?2 1
lgpl-3.0; lesser; (?:gnu )?lesser general public license(?: version)? v?3
lgpl-2.0; library general; (?:gnu )?library general public license(?: version)? v?2
gpl-1.0; general public; (?:gnu )?general public license(?: version)? v?1
gpl-2.0; general public; (?:gnu )?general public license(?: version)? v?2
gpl-3.0; general public; (?:gnu )?general public license(?: version)? v?3
gfdl-1.3; free documentation; (?:gnu )?free documentation license(?: version)? v?1 3
gfdl-1.2; free documentation; (?:gnu )?free documentation license(?: version)? v?1 2
apache-2.0; apache; apache (?:software )?license(?: version)? v?2(?: 0)?
apache-1.1; apache; apache (?:software )?license(?: version)? v?1 1
apache-1.0; apache; apache (?:software )?license(?: version)? v?1 0
mit-0; mit no; mit no attribution
mit; mit; (?:expat|mit x11|x11 mit)
x11; x11; x11
bsd-2-clause; bsd; (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)
bsd-3-clause; bsd; (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)
bsd-4-clause; bsd; (?:original bsd|bsd 4 clause|4 clause bsd)
0bsd; bsd; (?:zero clause bsd|bsd zero clause|0bsd)
isc; isc; isc
mpl-1.0; mozilla; mozilla public license(?: version)? v?1 0
mpl-1.1; mozilla; mozilla public license(?: version)? v?1 1
mpl-2.0; mozilla; mozilla public license(?: version)? v?2 0
epl-1.0; eclipse; eclipse public license(?: version)? v?1 0
epl-2.0; eclipse; eclipse public license(?: version)? v?2 0
cpl-1.0; common public; common public license(?: version)? v?1 0
cddl-1.0; common development; common development and distribution license(?: version)? v?1 0
cddl-1.1; common development; common development and distribution license(?: version)? v?1 1
cc0-1.0; cc0; (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by-4.0; creative commons; creative commons attribution 4 0(?: international)?
cc-by-3.0; creative commons; creative commons attribution 3 0(?: unported)?
cc-by-sa-4.0; creative commons; creative commons attribution share ?alike 4 0(?: international)?
cc-by-sa-3.0; creative commons; creative commons attribution share ?alike 3 0(?: unported)?
cc-by-nc-4.0; creative commons; creative commons attribution non ?commercial 4 0(?: international)?
cc-by-nc-sa-4.0; creative commons; creative commons attribution non ?commercial share ?alike 4 0(?: international)?
cc-by-nd-4.0; creative commons; creative commons attribution no ?deriv(?:ative)?s 4 0(?: international)?
cc-by-nc-nd-4.0; creative commons; creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?
unlicense; unlicense; (?:the )?unlicense
wtfpl; wtfpl; wtfpl(?: version 2| v2)?
zlib; zlib; (?:zlib|zlib libpng)
libpng; libpng; libpng
artistic-1.0; artistic; artistic license(?: version)? v?1 0
artistic-2.0; artistic; artistic license(?: version)? v?2 0
bsl-1.0; boost; boost software license(?: version)? v?1 0
python-2.0; python; python (?:software foundation )?license(?: version)? v?2
ofl-1.1; open font; (?:sil )?open font license(?: version)? v?1 1
eupl-1.1; european union; european union public licen[cs]e(?: version)? v?1 1
eupl-1.2; european union; european union public licen[cs]e(?: version)? v?1 2
osl-3.0; open software; open software license(?: version)? v?3 0
afl-3.0; academic free; academic free license(?: version)? v?3 0
ecl-2.0; educational; educational community license(?: version)? v?2 0
ms-pl; microsoft; microsoft public
ms-rl; microsoft; microsoft reciprocal
ncsa; illinois; university of illinois ncsa open source
postgresql; postgresql; postgresql
php-3.01; php; php license(?: version)? v?3 01
ruby; ruby; ruby
openssl; openssl; openssl
upl-1.0; universal permissive; universal permissive license(?: version)? v?1 0
w3c; w3c; w3c software(?: notice and)?
odbl-1.0; open database; (?:odc )?open database license(?: version)? v?1 0
odc-by-1.0; open data commons; open data commons attribution license(?: version)? v?1 0
pddl-1.0; public domain dedication; (?:odc )?public domain dedication and license(?: version)? v?1 0
mulan-psl-2.0; mulan; mulan permissive software license(?: version)? v?2
blueoak-1.0.0; blue oak; blue oak model license(?: version)? v?1 0 0
busl-1.1; business source; business source license(?: version)? v?1 1
sspl-1.0; server side; server side public license(?: version)? v?1
elastic-2.0; elastic; elastic license(?: version)? v?2 0
qpl-1.0; q public; q public license(?: version)? v?1 0
sleepycat; sleepycat; sleepycat
vim; vim; vim
curl; curl; curl
""".strip().splitlines()

# Short names of the same licenses, in the same form.  Those without a version stand for any version not listed.
SHORT_NAMES = """
agpl-3.0; agpl; (?:gnu )?agpl(?: version)? ?v?3(?: 0)?
agpl-1.0; agpl; (?:gnu )?agpl(?: version)? ?v?1(?: 0)?
agpl; agpl; (?:gnu )?agpl
lgpl-2.0; lgpl; (?:gnu )?lgpl(?: version)? ?v?2(?: 0)?
lgpl-2.1; lgpl; (?:gnu )?lgpl(?: version)? ?v?2 1
lgpl-3.0; lgpl; (?:gnu )?lgpl(?: version)? ?v?3(?: 0)?
lgpl; lgpl; (?:gnu )?lgpl
gpl-1.0; gpl; (?:gnu )?gpl(?: version)? ?v?1(?: 0)?
gpl-2.0; gpl; (?:gnu )?gpl(?: version)? ?v?2(?: 0)?
gpl-3.0; gpl; (?:gnu )?gpl(?: version)? ?v?3(?: 0)?
gpl; gpl; (?:gnu )?gpl
gfdl-1.2; fdl; (?:gnu )?g?fdl(?: version)? ?v?1 2
gfdl-1.3; fdl; (?:gnu )?g?fdl(?: version)? ?v?1 3
apache-2.0; apache; apache(?: version)? ?v?2(?: 0)?
apache-1.1; apache; apache(?: version)? ?v?1 1
apache-1.0; apache; apache(?: version)? ?v?1 0
apache; apache; apache
mit-0; mit 0; mit 0
mit; mit; mit
mit; expat; expat
bsd-2-clause; bsd; bsd 2
bsd-3-clause; bsd; bsd 3
bsd-4-clause; bsd; bsd 4
bsd; bsd; bsd
mpl-1.0; mpl; mpl(?: version)? ?v?1 0
mpl-1.1; mpl; mpl(?: version)? ?v?1 1
mpl-2.0; mpl; mpl(?: version)? ?v?2(?: 0)?
mpl; mpl; mpl
epl-1.0; epl; epl(?: version)? ?v?1(?: 0)?
epl-2.0; epl; epl(?: version)? ?v?2(?: 0)?
cpl-1.0; cpl; cpl(?: version)? ?v?1(?: 0)?
cddl-1.0; cddl; cddl(?: version)? ?v?1(?: 0)?
cddl-1.1; cddl; cddl(?: version)? ?v?1 1
cc-by-4.0; cc by; cc by v?4(?: 0)?(?: international)?
cc-by-3.0; cc by; cc by v?3(?: 0)?(?: unported)?
cc-by; cc by; cc by
cc-by-sa-4.0; cc by sa; cc by sa v?4(?: 0)?(?: international)?
cc-by-sa-3.0; cc by sa; cc by sa v?3(?: 0)?(?: unported)?
cc-by-sa; cc by sa; cc by sa
cc-by-nc-4.0; cc by nc; cc by nc v?4(?: 0)?(?: international)?
cc-by-nc; cc by nc; cc by nc
cc-by-nc-sa-4.0; cc by nc sa; cc by nc sa v?4(?: 0)?(?: international)?
cc-by-nc-sa; cc by nc sa; cc by nc sa
cc-by-nd-4.0; cc by nd; cc by nd v?4(?: 0)?(?: international)?
cc-by-nd; cc by nd; cc by nd
cc-by-nc-nd-4.0; cc by nc nd; cc by nc nd v?4(?: 0)?(?: international)?
cc-by-nc-nd; cc by nc nd; cc by nc nd
artistic-1.0; artistic; artistic v?1(?: 0)?
artistic-2.0; artistic; artistic v?2(?: 0)?
bsl-1.0; boost; boost(?: software)?(?: v?1 0)?
python-2.0; psf; psf(?: v?2(?: 0)?)?
ofl-1.1; ofl; (?:sil )?ofl(?: version)? ?v?1 1
eupl-1.1; eupl; eupl(?: version)? ?v?1 1
eupl-1.2; eupl; eupl(?: version)? ?v?1 2
osl-3.0; osl; osl(?: version)? ?v?3(?: 0)?
afl-3.0; afl; afl(?: version)? ?v?3(?: 0)?
ecl-2.0; ecl; ecl(?: version)? ?v?2(?: 0)?
ms-pl; ms pl; ms pl
ms-rl; ms rl; ms rl
ncsa; ncsa; ncsa
upl-1.0; upl; upl(?: version)? ?v?1(?: 0)?
odbl-1.0; odbl; (?:odc )?odbl(?: v?1(?: 0)?)?
odc-by-1.0; odc by; odc by(?: v?1(?: 0)?)?
pddl-1.0; pddl; (?:odc )?pddl(?: v?1(?: 0)?)?
mulan-psl-2.0; mulan; mulan psl ?v?2(?: 0)?
blueoak-1.0.0; blue oak; blue oak(?: 1 0 0)?
busl-1.1; busl; busl(?: v?1 1)?
sspl-1.0; sspl; sspl(?: v?1(?: 0)?)?
elastic-2.0; elastic; elastic v?2(?: 0)?
""".strip().splitlines()
LICENSE = r"(?: open source)?(?: licen[cs]e)?"
ORDINARY_WORDS = ("ruby", "vim", "curl")  # names that may follow the word license by chance

# Sentences by which the licenses' own texts are known: label, a word that every match holds, and the sentence.
WORDINGS = """
mit; obtaining; permission is hereby granted free of charge to any person obtaining a copy of this software
isc; hereby; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
apache-2.0; perpetual; grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl; redistribute; you can redistribute it and or modify it under the terms of the gnu general public license
lgpl; redistribute; you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl; redistribute; you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0; subject; this source code form is subject to the terms of the mozilla public license v 2 0
zlib; misrepresented; the origin of this software must not be misrepresented
unlicense; unencumbered; this is free and unencumbered software released into the public domain
bsl-1.0; obtaining; permission is hereby granted free of charge to any person or organization obtaining a copy of the software
""".strip().splitlines()


def signature_rules() -> tuple[LicenseRule, ...]:
    """Rules in order of priority: base phrases, the licenses' own wording, then five forms of each name, the most telling first."""
    rules = list(BASE)
    known = [tuple(map(str.strip, line.split(";"))) for line in NAMES + SHORT_NAMES]
    for label, keyword, sentence in (map(str.strip, line.split(";")) for line in WORDINGS):
        rules.append(LicenseRule(label, keyword, sentence, 1.0, cue=keyword))
    for label, keyword, name in known:
        rules.append(LicenseRule(label, keyword, rf"licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{name}{LICENSE}", 1.0,
                                 cue="licen"))
    for label in dict.fromkeys(label for label, _, _ in known):
        tag = label.replace("-", " ").replace(".", " ")
        rules.append(LicenseRule(label, "spdx", rf"spdx license identifier {tag}(?: only| or later)?", 1.0, cue="licen"))
    for label, keyword, name in known:
        rules.append(LicenseRule(label, keyword, rf"{OFFERED} under (?:the )?(?:terms of (?:the )?)?{name}{LICENSE}", 0.95,
                                 cue=f"{OFFERED}{GAP}under"))
    for label, keyword, name in known:
        licensed = name if "licen" in name else rf"{name}(?: open source)? licen[cs]e"
        rules.append(LicenseRule(label, keyword, licensed, 0.8, cue="licen"))
    for label, keyword, name in known:
        stated = "is " if name in ORDINARY_WORDS else "(?:is )?"
        rules.append(LicenseRule(label, keyword, rf"licen[cs]e {stated}(?:the )?{name}", 0.7, cue="licen"))
    return tuple(rules)


def find_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] | None = None) -> DataFrame:
    """Detections: doc_id, text_key, start and end (words from 0, end exclusive), rule_no, label, score, base.

    Only words count, so line breaks and punctuation inside a phrase do not
    matter.  A null text has no detections.
    """
    rules = rules or signature_rules()
    table = docs.sparkSession.createDataFrame(
        [(i, r.label, r.keyword, rf"(?<![^ ]){r.pattern}(?![^ ])", r.score, r.base) for i, r in enumerate(rules)],
        "rule_no int, label string, keyword string, pattern string, score double, base boolean")
    cues = "|".join(sorted({r.cue for r in rules}))
    plain = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("low"))
             .where(F.rlike("low", F.lit(cues)))
             .select("doc_id", "text_key", F.trim(F.regexp_replace("low", GAP, " ")).alias("plain")).distinct())
    keywords = F.array_compact(F.array(*[F.when(F.contains("plain", F.lit(k)), k) for k in sorted({r.keyword for r in rules})]))
    tried = (plain.select("*", F.explode(keywords).alias("keyword")).join(F.broadcast(table), "keyword")
             .where(F.expr("rlike(plain, pattern)")))

    def blanks(text):
        return F.length(text) - F.length(F.replace(text, F.lit(" ")))

    places = match_places(F.col("plain"), F.col("pattern"), length=blanks)
    found = stored(tried.select("doc_id", "text_key", "rule_no", "label", "score", "base", F.explode(places).alias("m"))
                   .select("doc_id", "text_key", F.col("m.start").cast("long").alias("start"),
                           (F.col("m.end") + 1).cast("long").alias("end"), "rule_no", "label", "score", "base"),
                   "license-places")
    before = (Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "rule_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("reached", F.max("end").over(before))
            .where(F.col("base") | F.col("reached").isNull() | (F.col("end") > F.col("reached"))).drop("reached"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: words, places of the base phrases, labels and the best score; one output row per input row."""
    base = F.col("base")

    def labels(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    found = find_licenses(docs).groupBy("doc_id", "text_key").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.lit(True)).alias("labels"), F.max("score").alias("score"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.regexp_count(F.lower("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (rows.alias("d").join(stored(found, "license-labels").alias("f"),
                                 F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                                 & (F.col("d.text_key") == F.col("f.text_key")), "left")
            .select("d.doc_id", "d.n_words", F.coalesce("f.n_base", F.lit(0)).alias("n_base"), "f.first_word", "f.last_word",
                    F.coalesce("f.base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("f.labels", F.lit("")).alias("labels"), F.coalesce("f.score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of the whole ``documents`` table."""
    return license_report(read_table(spark, data_dir, "documents"))

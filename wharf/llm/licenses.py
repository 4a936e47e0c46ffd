"""License scans: which documents carry which license notice.

Templates are whole license texts, the headers that longer licenses ask for in
source files, and short notices.  They are looked up by MinHash bands over
overlapping windows and verified by exact shingle containment; punctuation and
case don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import license_texts
from wharf.llm.containment import contained_items
from wharf.llm.words import PUNCTUATION
from wharf.session import materialize
from wharf.sources.tables import read_table

#: License identifier and its text, a notice that names it, or a paragraph that only it has.
TEMPLATES = [
    ("AGPL-3.0", license_texts.AGPL_3_0_HEADER),
    ("Apache-2.0", license_texts.APACHE_2_0_HEADER),
    ("BSD-2-Clause", license_texts.BSD_2_CLAUSE),
    ("BSD-3-Clause", license_texts.BSD_3_CLAUSE),
    ("BSL-1.0", license_texts.BSL_1_0),
    ("GPL-2.0", license_texts.GPL_2_0_HEADER),
    ("GPL-3.0", license_texts.GPL_3_0_HEADER),
    ("ISC", license_texts.ISC),
    ("LGPL-3.0", license_texts.LGPL_3_0_HEADER),
    ("MIT", license_texts.MIT),
    ("Unlicense", license_texts.UNLICENSE),
    ("Zlib", license_texts.ZLIB),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Released under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Licenses whose wording includes that of a more general entry.
IMPLIED = [("BSD-3-Clause", "BSD-2-Clause"), ("BSD-3-Clause", "BSD"), ("BSD-2-Clause", "BSD"), ("GPL-2.0", "GPL"), ("GPL-3.0", "GPL")]


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Documents (``doc_id``) with a license notice, one row per license found.

    Returns ``doc_id``, ``license`` and the best ``containment`` of its templates.
    The default threshold parts notices that differ in one word, such as a
    version, when they have some forty words or fewer.  A license that another one
    of the document implies (``IMPLIED``) has no row of its own.  See
    ``contained_items`` for nulls, short texts and repeated rows.
    """
    spark = documents.sparkSession
    numbered = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template bigint, license string, text string")
    found = contained_items(documents, numbered.select("template", "text"), "doc_id", "template", threshold=threshold, between=PUNCTUATION)
    named = materialize(found.join(numbered.select("template", "license"), "template")
                        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment")), "licenses")
    implied = named.join(spark.createDataFrame(IMPLIED, "license string, general string"), "license").select("doc_id", F.col("general").alias("license"))
    return named.join(implied, ["doc_id", "license"], "left_anti")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a license notice in it."""
    return license_notices(read_table(spark, sf_dir, "documents"))

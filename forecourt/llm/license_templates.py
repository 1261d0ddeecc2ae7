"""Reference templates for license detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from forecourt.runtime.frames import create_local_df

PROPRIETARY = "proprietary"
GENERIC_BSD = "BSD"

# Maps each SPDX identifier to the names used for that license in notices and titles.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "AGPL v3 license"),
    "Apache-2.0": ("Apache License Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License Version 1.0",),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 license"),
    "EPL-1.0": ("Eclipse Public License v 1.0",),
    "EPL-2.0": ("Eclipse Public License v 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License version 1.3",),
    "GPL-1.0": ("GNU General Public License version 1",),
    "GPL-2.0": ("GNU General Public License version 2", "GPL v2 license"),
    "GPL-3.0": ("GNU General Public License version 3", "GPL v3 license"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "LGPL v2.1 license"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "LGPL v3 license"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License version 1.1",),
    "MPL-2.0": ("Mozilla Public License version 2.0",),
    "PSF-2.0": ("Python Software Foundation License version 2",),
    "Unlicense": ("The Unlicense",),
}

# Common phrasings of a license notice, with a placeholder for the license name.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This project is distributed under the terms of the {}",
    "You can redistribute and modify this software or file under the terms of the {}",
    "Under the terms of the {} as published by the Free Software Foundation",
)

# Titles or opening words of licenses and their headers. The BSD variants share the same opening.
_LICENSE_HEADERS = {
    PROPRIETARY: "All rights reserved",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    GENERIC_BSD: "Redistribution and use in source and binary forms, with or without modification",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. {}
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""

# Standard texts of short licenses that files include in full, usually without naming the license.
_FULL_TEXTS = {
    "BSD-2-Clause": _BSD_TERMS.format(""),
    "BSD-3-Clause": _BSD_TERMS.format("""
        Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.
    """),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. The software is provided "as is" and the author disclaims all
        warranties with regard to this software including all implied warranties of merchantability
        and fitness. In no event shall the author be liable for any special, direct, indirect, or
        consequential damages or any damages whatsoever resulting from loss of use, data or profits,
        whether in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software.
    """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the
        use or other dealings in the software.
    """,
}


def build_notice_templates(spark: SparkSession) -> DataFrame:
    """Return `license` and `text` rows for common notices and the full texts of short licenses."""
    templates = [*_LICENSE_HEADERS.items(), *_FULL_TEXTS.items()]
    for license_id, names in _LICENSE_NAMES.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [
            (license_id, fmt.format(name)) for name in names for fmt in _NOTICE_FORMATS
        ]
    return create_local_df(spark, templates, "license string, text string")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the built-in templates plus full license texts from `<folder>/<identifier>.txt`."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts = files.select(license_id.alias("license"), col("value").alias("text"))
    return build_notice_templates(spark).unionByName(texts)

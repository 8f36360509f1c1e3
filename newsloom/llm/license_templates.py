"""Text templates for detecting common license notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 License", "CC BY 4.0"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = [
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version. This program is distributed "
    "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public "
    "License for more details."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# The standard headers, grants and titles of the licenses.
_LICENSE_TEXTS = {
    "AGPL-3.0": [
        _GNU_HEADER.format(kind="Affero General", version="3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [_BSD_GRANT],
    "BSD-3-Clause": [
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ],
    "GPL-2.0": [
        _GNU_HEADER.format(kind="General", version="2"),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format(kind="General", version="3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format(kind="Lesser General", version="2.1"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format(kind="Lesser General", version="3"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def common_templates(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` per template. Add rows, such as full texts, to extend coverage."""
    rows = [(spdx, text) for spdx, texts in _LICENSE_TEXTS.items() for text in texts]
    for spdx, names in _LICENSE_NAMES.items():
        rows.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        rows += [
            (spdx, f"{prefix} {name}") for name in names for prefix in _NOTICE_PREFIXES
        ]
    templates = array(*[struct(lit(spdx), lit(text)) for spdx, text in rows])
    return (
        spark.range(1, numPartitions=1)
        .select(inline(templates))
        .toDF("license", "text")
    )

"""Default training texts for the licence scanner."""

# Per licence family: its standard notices, characteristic sentences of its public text, and SPDX tags.
LICENSE_TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-SA": (
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "GPL": (
        "licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under the MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She studied at MIT and released her first paper under a pen name",
    "The Apache server version 2.0 logs each request to a file",
    "A fishing license is required under state law",
    "The general public was granted free use of the commons",
    "All seats are reserved and human rights groups may attend",
    "The gnu is a lesser known antelope",
    "Mozilla released the source code of its software",
    "Put me in cc and send a copy by 4",
    "Licensed electricians work under strict terms",
    "The creative team bought an international domain",
    "Copying a binary file is permitted on BSD systems",
    "Any person in charge may give written permission",
)

# N-grams made up entirely of these words are uninformative and excluded from the vocabulary.
STOP_WORDS = frozenset(
    "a and any are be by can in into is it no of or the this to via with without you".split()
)

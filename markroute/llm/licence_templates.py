"""Text templates used to train the licence classifier and to confirm its predictions."""

from __future__ import annotations

# Common licence names, by family.
LICENCE_NAMES = {
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "cc-by": [
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "cc-by-nc": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "cc-by-nd": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ],
    "cc-by-sa": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "gpl": [
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU Affero General Public License",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["the MIT License", "the Expat License", "MIT"],
    "mpl": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "public-domain": [
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "the Unlicense",
    ],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {}.",
    "SPDX-License-Identifier: {}",
]

# Standard notices and opening clauses that identify each family.
NOTICES = {
    "all-rights-reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Synthetic training examples for the unknown class. They share words with the notices but name no known licence.
HARD_NEGATIVES = [
    *(
        grant.format(name)
        for grant in GRANT_TEMPLATES
        for name in ("the Example License", "a separate agreement, version 2.0")
    ),
    "The prisoner was released under the terms of the amnesty.",
    "She studied at MIT and later joined the Free Software Foundation.",
    "The Apache web server is available in version 2.0.",
    "The general public may apply for a driving license.",
    "All seats are reserved, and all rights of way remain open.",
    "Mozilla has released version 3.0 of its browser for BSD and GNU systems.",
    "The commons is a creative place, and this work is free of charge.",
    "The facts have long been in the public domain.",
]

TEMPLATES = {
    family: [
        *(
            grant.format(name)
            for name in LICENCE_NAMES.get(family, [])
            for grant in GRANT_TEMPLATES
        ),
        *NOTICES.get(family, []),
    ]
    for family in sorted(LICENCE_NAMES | NOTICES)
}

"""Reference text for training the licence classifier and confirming its predictions."""

# Standard notices and opening clauses of public licences, and their usual short forms, by family.
NOTICES = {
    "MIT": (
        "Licensed under the MIT License.",
        "This software is released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that share vocabulary with the notices but belong to none of their families.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate agreement.",
    "This software is released under a license that has yet to be chosen.",
    "This work is licensed under the Eclipse Public License, version 2.0.",
    "SPDX-License-Identifier: Zlib",
    "Drivers must be licensed under state law and carry a copy of the license.",
    "The museum is open to the general public, free of charge.",
    "A team at MIT has released version 3 of the software and its documentation files.",
    "The Apache web server and the GNU compiler run on BSD.",
    "All seats are reserved, and the rights to the film were sold.",
    "All human beings are born free and equal in dignity and rights.",
    "The foundation has published a creative work on international public health.",
    "The domain is available, but you may need written permission to use it.",
)

# English stop words. N-grams made up entirely of these carry no signal about the licence.
STOP_WORDS = frozenset("""
    a all an and any are as at be been by can has in into is it may no of or that the this to under
    via with without you
    """.split())

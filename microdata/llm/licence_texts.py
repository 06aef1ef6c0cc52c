"""Usual wordings of licence notices: short notices, file headers, licence bodies and SPDX tags."""

from __future__ import annotations

from collections.abc import Mapping

_GNU = (
    "This work is licensed under the GNU {0}General Public License, version 3",
    "You can redistribute it under the terms of the GNU {0}General Public License",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version",
    "See the GNU {0}General Public License for more details",
    "You should have received a copy of the GNU {0}General Public License along with this program",
    "GNU {0}General Public License v3.0",
    "Released under the {1} license",
    "Licensed under {1}v3",
    "License: {1}",
)


def _gnu(kind: str, short: str) -> tuple[str, ...]:
    return tuple(text.format(kind, short) for text in _GNU)


_WORDINGS: Mapping[str, tuple[str, ...]] = {
    "agpl": _gnu("Affero ", "AGPL"),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the Apache License",
        "Apache License Version 2.0, January 2004",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "The ASF licenses this file to you under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache 2.0 license",
        "License: Apache 2.0",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0",
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license",
        "Distributed under the terms of the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
        "Released under the BSD license",
        "BSD 2-Clause License",
        "License: BSD",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Available under the Creative Commons Attribution-ShareAlike License",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
        "Released under the CC0 1.0 Universal Public Domain Dedication",
        "License: CC BY-SA 4.0",
    ),
    "eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Distributed under the Eclipse Public License",
    ),
    "gpl": _gnu("", "GPL"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License",
        "Licensed under ISC",
        "License: ISC",
    ),
    "lgpl": (
        *_gnu("Lesser ", "LGPL"),
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version",
        "You should have received a copy of the GNU Library General Public License along with this library",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
        "The MIT License (MIT)",
        "Licensed under MIT",
        "License: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file "
        "except in compliance with the License",
        "Released under the Mozilla Public License",
        "Licensed under MPL 2.0",
        "License: MPL 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
        "Released under the Unlicense",
        "For more information, please refer to http://unlicense.org",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software",
        "This notice may not be removed or altered from any source distribution",
        "Released under the zlib license",
    ),
}
_SPDX: Mapping[str, tuple[str, ...]] = {
    "agpl": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "apache": ("Apache-2.0", "Apache-2.0 WITH LLVM-exception"),
    "boost": ("BSL-1.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause", "0BSD"),
    "creative-commons": ("CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"),
    "eclipse": ("EPL-1.0", "EPL-2.0"),
    "gpl": ("GPL-2.0", "GPL-2.0-only", "GPL-3.0-or-later"),
    "isc": ("ISC",),
    "lgpl": ("LGPL-2.1", "LGPL-2.1-or-later", "LGPL-3.0-only"),
    "mit": ("MIT",),
    "mpl": ("MPL-1.1", "MPL-2.0"),
    "unlicense": ("Unlicense",),
    "zlib": ("Zlib",),
}
# Wordings by licence family.
TEMPLATES: Mapping[str, tuple[str, ...]] = {
    name: (*texts, *(f"SPDX-License-Identifier: {tag}" for tag in _SPDX[name])) for name, texts in _WORDINGS.items()
}

"""Standard licence texts and file headers by SPDX identifier.

Texts are compared by their words, so layout and order don't matter. Longer
texts lie in ``standard_licenses``. The Affero licence is derived from the
GNU one, and the two Creative Commons licences are given by their main terms.
"""

from __future__ import annotations

from collections import defaultdict
from importlib import resources

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
{holders}BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

SHORT = {
    "MIT": """MIT License. Copyright (c). Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""" + AS_IS.format(holders="OR COPYRIGHT HOLDERS "),
    "ISC": """ISC License. Copyright (c). Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
""" + AS_IS.format(holders="") + " For more information, please refer to https://unlicense.org",
}

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
NO_WARRANTY = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy
of the {name} along with this program. If not, see https://www.gnu.org/licenses/."""
GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"), "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"), "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

AFFERO = """Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License,
if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer
network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing
access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. """

CREATIVE_COMMONS = """Creative Commons Attribution{nc} 4.0 International Public License. By exercising the Licensed Rights, You accept
and agree to be bound by the terms and conditions of this Creative Commons Attribution{nc} 4.0 International Public License ("Public
License"). To the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in consideration of
Your acceptance of these terms and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor
receives from making the Licensed Material available. Section 1 Definitions. Adapted Material means material subject to Copyright and
Similar Rights that is derived from or based upon the Licensed Material and in which the Licensed Material is translated, altered,
arranged, transformed, or otherwise modified in a manner requiring permission under the Copyright and Similar Rights held by the
Licensor. Adapter's License means the license You apply to Your Copyright and Similar Rights in Your contributions to Adapted Material.
Effective Technological Measures. Exceptions and Limitations means fair use, fair dealing. Licensed Material means the artistic or
literary work, database, or other material to which the Licensor applied this Public License. Licensor means the individual or entity
granting rights under this Public License. {definition}Share means to provide material to the public by any means or process that requires
permission under the Licensed Rights. Sui Generis Database Rights. You means the individual or entity exercising the Licensed Rights
under this Public License. Section 2 Scope. Subject to the terms and conditions of this Public License, the Licensor hereby grants You a
worldwide, royalty-free, non-sublicensable, non-exclusive, irrevocable license to exercise the Licensed Rights in the Licensed Material
to reproduce and Share the Licensed Material, in whole or in part{only}; and produce, reproduce, and Share Adapted Material{only}. Moral
rights, publicity, privacy, patent and trademark rights are not licensed under this Public License. To the extent possible, the Licensor
waives any right to collect royalties from You for the exercise of the Licensed Rights{royalties}. Section 3 License Conditions.
Attribution. If You Share the Licensed Material (including in modified form), You must retain identification of the creator(s) of the
Licensed Material, a copyright notice, a notice that refers to this Public License, a notice that refers to the disclaimer of warranties,
a URI or hyperlink to the Licensed Material; indicate if You modified the Licensed Material. Section 4 Sui Generis Database Rights. Where
the Licensed Rights include Sui Generis Database Rights that apply to Your use of the Licensed Material, You may extract, reuse,
reproduce, and Share all or a substantial portion of the contents of the database{only}. Section 5 Disclaimer of Warranties and Limitation
of Liability. Unless otherwise separately undertaken by the Licensor, to the extent possible, the Licensor offers the Licensed Material
as-is and as-available, and makes no representations or warranties of any kind concerning the Licensed Material. Section 6 Term and
Termination. This Public License applies for the term of the Copyright and Similar Rights licensed here. Section 7 Other Terms and
Conditions. The Licensor shall not be bound by any additional or different terms or conditions communicated by You unless expressly agreed.
Section 8 Interpretation. For the avoidance of doubt, this Public License does not reduce, limit, restrict, or impose conditions on any
use of the Licensed Material that could lawfully be made without permission under this Public License."""


def standard_texts() -> dict[str, list[str]]:
    """Whole licences and the headers that they ask for in files."""
    texts = defaultdict(list, {name: [text] for name, text in SHORT.items()})
    for file in resources.files("hangar.llm").joinpath("standard_licenses").iterdir():
        texts[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    new_bsd = texts["BSD-3-Clause"][0]
    texts["BSD-2-Clause"].append(new_bsd[: new_bsd.index("3. Neither")] + new_bsd[new_bsd.index("THIS SOFTWARE") :])
    gnu = texts["GPL-3.0"][0].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    own = gnu.index("13. Use with the GNU Affero")
    texts["AGPL-3.0"].append(gnu[:own] + AFFERO + gnu[own:])
    texts["CC-BY-4.0"].append(CREATIVE_COMMONS.format(nc="", definition="", only="", royalties=""))
    texts["CC-BY-NC-4.0"].append(
        CREATIVE_COMMONS.format(
            nc="-NonCommercial", only=" for NonCommercial purposes only",
            definition="NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. ",
            royalties=", including when the Licensed Material is used other than for NonCommercial purposes",
        )
    )
    texts["Apache-2.0"].append(APACHE)
    texts["MPL-2.0"].append(MOZILLA)
    for name, (title, version) in GNU.items():
        texts[name] += [GRANT.format(name=title, version=version), (GRANT + NO_WARRANTY).format(name=title, version=version)]
    return dict(texts)

"""Public licence notices and texts to look for, by name. Several texts may share a licence."""

from importlib.resources import files

BSD_CLAUSES = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
               "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
               "this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
               "the distribution.")
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("BSD-3-Clause", f"{BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *[(f"{short}-{version}", f"This work is licensed under the GNU {name} General Public License, version {version}.")
      for short, name, version in [("AGPL", "Affero", "3.0"), ("LGPL", "Lesser", "3.0"), ("LGPL", "Lesser", "2.1")]],
    *[(f"{short}-{version}", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                             f"{name} General Public License as published by the Free Software Foundation, either version "
                             f"{version} of the License, or (at your option) any later version.")
      for short, name, version in [("AGPL", "Affero", "3.0"), ("LGPL", "Lesser", "3.0"), ("LGPL", "Lesser", "2.1")]
      for work in ("program", "library")],
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
                 "your option) any later version."),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-4-Clause", f"{BSD_CLAUSES} All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement: This product includes software developed by the copyright holder. Neither the "
                     "name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MIT-0", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
              "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
              "to permit persons to whom the Software is furnished to do so."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
                  "for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote "
             "the original software. If you use this software in a product, an acknowledgment in the product documentation would "
             "be appreciated but is not required. Altered source versions must be plainly marked as such, and must not be "
             "misrepresented as being the original software. This notice may not be removed or altered from any source "
             "distribution."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    *[(f"CC-{short}-4.0", text) for short, name in [
        ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
      for text in (f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")],
    ("All rights reserved", "All rights reserved."),
]

#: Whole licences without their appendices, one file each.
BODIES: list[tuple[str, str]] = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
                                 for file in sorted(files("scanlens.llm").joinpath("license_bodies").iterdir(), key=lambda f: f.name)
                                 if file.name.endswith(".txt")]

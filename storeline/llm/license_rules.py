"""Signatures of software and content licenses.

Patterns are matched against words in lower case with single spaces between them, so '2.0' reads '2 0' and 'BSD-3'
reads 'bsd 3'. They start and end with whole words. Rules stand under a keyword that every text they match holds, and
are listed as level, label and pattern. The lower the level, the more a match says: 1 is the wording of a license or of
its notice, 2 a name with its version or an identifier, 3 a name alone, 4 a passing mention.
"""

from __future__ import annotations

import re

# Phrases that always count, wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# How far each level is to be trusted.
TRUST = {1: 1.0, 2: 0.9, 3: 0.75, 4: 0.5}

# Shorthand in patterns: <under> introduces a license, <v> is the word version and <later> an option for later ones.
SHORTHAND = {
    "<under>": "(?:licen[sc]ed|released|distributed|published|available|provided|covered|shared) (?:under|by) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?",
    "<v>": "(?:version |v |v)?",
    "<later>": "(?: or (?:\\(?at your option\\)? )?(?:any )?later(?: version)?| plus)",
}

RULES = """
[general public]
1 gpl-3.0-or-later free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
1 gpl-2.0-or-later free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
1 gpl-2.0-only under the terms of the gnu general public license version 2 (?:only|as published by the free software foundation)
1 gpl-3.0-only under the terms of the gnu general public license version 3 (?:only|as published by the free software foundation)
1 gpl see the gnu general public license for more details
1 gpl you should have received a copy of the gnu general public license
1 gpl <under>gnu general public license
1 gpl-3.0 <under>gnu general public license <v>3(?: 0)?
1 gpl-2.0 <under>gnu general public license <v>2(?: 0)?
2 gpl-1.0 gnu general public license <v>1(?: 0)?
2 gpl-2.0 gnu general public license <v>2(?: 0)?
2 gpl-2.0-or-later gnu general public license <v>2(?: 0)?<later>
2 gpl-3.0 gnu general public license <v>3(?: 0)?
2 gpl-3.0-or-later gnu general public license <v>3(?: 0)?<later>
3 gpl gnu general public license
3 gpl gnu general public licence
1 lgpl free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
1 lgpl see the gnu (?:lesser|library) general public license for more details
1 lgpl you should have received a copy of the gnu (?:lesser|library) general public license
1 lgpl <under>gnu (?:lesser|library) general public license
2 lgpl-2.0 gnu library general public license <v>2(?: 0)?
2 lgpl-2.1 gnu lesser general public license <v>2 1
2 lgpl-2.1-or-later gnu lesser general public license <v>2 1<later>
2 lgpl-3.0 gnu lesser general public license <v>3(?: 0)?
2 lgpl-3.0-or-later gnu lesser general public license <v>3(?: 0)?<later>
3 lgpl (?:gnu )?(?:lesser|library) general public licen[sc]e
1 agpl free software you can redistribute it and or modify it under the terms of the gnu affero general public license
1 agpl see the gnu affero general public license for more details
1 agpl you should have received a copy of the gnu affero general public license
1 agpl <under>gnu affero general public license
2 agpl-1.0 affero general public license <v>1(?: 0)?
2 agpl-3.0 gnu affero general public license <v>3(?: 0)?
2 agpl-3.0-or-later gnu affero general public license <v>3(?: 0)?<later>
3 agpl (?:gnu )?affero general public licen[sc]e
[gpl]
1 gpl <under>gpl
1 lgpl <under>lgpl
1 agpl <under>agpl
2 gpl-1.0 gpl <v>1(?: 0)?(?: only)?
2 gpl-2.0 gpl <v>2(?: 0)?(?: only)?
2 gpl-2.0-or-later gpl <v>2(?: 0)?<later>
2 gpl-2.0 gplv2
2 gpl-3.0 gpl <v>3(?: 0)?(?: only)?
2 gpl-3.0-or-later gpl <v>3(?: 0)?<later>
2 gpl-3.0 gplv3
2 lgpl-2.0 lgpl <v>2(?: 0)?(?: only)?
2 lgpl-2.1 lgpl <v>2 1(?: only)?
2 lgpl-2.1-or-later lgpl <v>2 1<later>
2 lgpl-3.0 lgpl <v>3(?: 0)?(?: only)?
2 lgpl-3.0 lgplv3
2 lgpl-3.0-or-later lgpl <v>3(?: 0)?<later>
2 agpl-3.0 agpl <v>3(?: 0)?(?: only)?
2 agpl-3.0 agplv3
2 agpl-3.0-or-later agpl <v>3(?: 0)?<later>
2 gpl-2.0-classpath-exception gpl <v>2(?: 0)? with classpath exception(?: 2 0)?
2 gpl (?:www )?gnu org licenses gpl(?: html| txt)?
2 gpl-2.0 gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?
2 gpl-3.0 gnu org licenses gpl 3 0(?: html| txt)?
2 lgpl gnu org licenses lgpl(?: html| txt)?
2 agpl gnu org licenses agpl(?: 3 0)?(?: html| txt)?
3 gpl gnu gpl
3 lgpl gnu lgpl
3 agpl gnu agpl
4 gpl (?:the )?gpl licen[sc]e
4 lgpl (?:the )?lgpl licen[sc]e
4 agpl (?:the )?agpl licen[sc]e
[free documentation]
1 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
2 gfdl-1.1 gnu free documentation license <v>1 1
2 gfdl-1.2 gnu free documentation license <v>1 2
2 gfdl-1.3 gnu free documentation license <v>1 3
3 gfdl (?:gnu )?free documentation licen[sc]e
[apache]
1 apache-2.0 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
1 apache-2.0 <under>apache (?:software )?license <v>2(?: 0)?
1 apache <under>apache (?:software )?license
1 apache-1.1 this product includes software developed by the apache software foundation
2 apache-1.0 apache (?:software )?license <v>1 0
2 apache-1.1 apache (?:software )?license <v>1 1
2 apache-2.0 apache (?:software )?license <v>2(?: 0)?
2 apache-2.0 apache 2 0(?: license)?
2 apache-2.0 apache org licenses license 2 0(?: html| txt)?
2 apache-2.0-llvm-exception apache 2 0 with llvm exceptions?
3 apache apache (?:software )?licen[sc]e
3 apache apache software foundation license
[permission is hereby granted]
1 mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
1 mit-notice permission is hereby granted free of charge to any person obtaining a copy
1 bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
1 unicode permission is hereby granted free of charge to any person obtaining a copy of (?:the )?unicode data files
1 ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software
[without fee]
1 postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
1 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
1 0bsd permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 hpnd permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
[mit licen]
1 mit <under>mit licen[sc]e
2 mit-0 mit license no attribution
2 mit opensource org licenses mit licen[sc]e
2 mit spdx license identifier mit license
3 mit (?:the )?mit licen[sc]e
3 mit-modified modified mit licen[sc]e
[expat]
3 mit expat licen[sc]e
3 mit mit expat
[licenses mit]
2 mit opensource org licenses mit(?: html| php)?
[source and binary forms]
1 bsd redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
1 bsd-notice redistributions? (?:and use )?in source and binary forms
[endorse or promote]
1 bsd-3-clause may be used to endorse or promote products derived from this software without specific prior written permission
1 bsd-3-clause neither the names? of .{1,120} nor the names of (?:its|their|other) contributors may be used to endorse or promote products
[all advertising materials]
1 bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledge?ment
[bsd]
1 bsd <under>(?:new |modified |simplified |revised )?bsd(?: style)? licen[sc]e
2 0bsd (?:zero clause bsd|0 clause bsd|bsd 0 clause|bsd zero clause)(?: licen[sc]e)?
2 0bsd 0bsd
2 bsd-1-clause (?:1 clause bsd|bsd 1 clause)(?: licen[sc]e)?
2 bsd-2-clause (?:2 clause bsd|two clause bsd|bsd 2 clause|bsd 2|simplified bsd|freebsd)(?: licen[sc]e)
2 bsd-2-clause bsd 2 clause
2 bsd-2-clause-patent bsd 2 clause (?:plus )?patent(?: licen[sc]e)?
2 bsd-3-clause (?:3 clause bsd|three clause bsd|bsd 3 clause|bsd 3|new bsd|modified bsd|revised bsd)(?: licen[sc]e)
2 bsd-3-clause bsd 3 clause
2 bsd-3-clause-clear (?:bsd 3 clause clear|clear bsd)(?: licen[sc]e)?
2 bsd-4-clause (?:4 clause bsd|four clause bsd|bsd 4 clause|original bsd|old bsd)(?: licen[sc]e)?
2 bsd opensource org licenses bsd(?: license)?(?: php)?
3 bsd bsd(?: style| like| type)? licen[sc]es?
[isc licen]
1 isc <under>isc licen[sc]e
3 isc (?:the )?isc licen[sc]e
[mozilla public]
1 mpl-2.0 this source code form is subject to the terms of the mozilla public license <v>2 0
1 mpl-1.1 the contents of this file are subject to the mozilla public license <v>1 1
1 mpl <under>mozilla public license
2 mpl-1.0 mozilla public license <v>1 0
2 mpl-1.1 mozilla public license <v>1 1
2 mpl-2.0 mozilla public license <v>2(?: 0)?
3 mpl mozilla public licen[sc]e
[mpl]
1 mpl <under>mpl
2 mpl-1.0 mpl <v>1 0
2 mpl-1.1 mpl <v>1 1
2 mpl-2.0 mpl <v>2(?: 0)?
2 mpl-2.0-no-copyleft-exception mpl 2 0 no copyleft exception
2 mpl-2.0 mozilla org mpl 2 0
4 mpl mpl licen[sc]e
[eclipse]
1 epl <under>eclipse (?:public|distribution) license
1 epl-2.0 this program and the accompanying materials are made available under the terms of the eclipse public license <v>2(?: 0)?
1 epl-1.0 this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
2 epl-1.0 eclipse public license <v>1(?: 0)?
2 epl-2.0 eclipse public license <v>2(?: 0)?
2 edl-1.0 eclipse distribution license(?: <v>1 0)?
3 epl eclipse public licen[sc]e
[epl]
2 epl-1.0 epl <v>1 0
2 epl-2.0 epl <v>2 0
[common development and distribution]
1 cddl the contents of this file are subject to the terms of the common development and distribution license
2 cddl-1.0 common development and distribution license <v>1 0
2 cddl-1.1 common development and distribution license <v>1 1
3 cddl common development and distribution licen[sc]e
[cddl]
2 cddl-1.0 cddl <v>1 0
2 cddl-1.1 cddl <v>1 1
3 cddl cddl licen[sc]e
[common public]
2 cpl-1.0 common public license <v>1 0
2 cpal-1.0 common public attribution license(?: <v>1 0)?
3 cpl common public licen[sc]e
[european union public]
1 eupl <under>european union public licen[sc]e
2 eupl-1.1 european union public licen[sc]e <v>1 1
2 eupl-1.2 european union public licen[sc]e <v>1 2
3 eupl european union public licen[sc]e
[eupl]
2 eupl-1.1 eupl <v>1 1
2 eupl-1.2 eupl <v>1 2
3 eupl <under>eupl
[microsoft]
2 ms-pl microsoft public license(?: ms pl)?
2 ms-rl microsoft reciprocal license(?: ms rl)?
3 proprietary microsoft software license terms
[artistic]
1 artistic <under>artistic license
2 artistic-1.0 artistic license <v>1(?: 0)?
2 artistic-2.0 artistic license <v>2(?: 0)?
3 artistic (?:the )?(?:clarified |perl )?artistic licen[sc]e
[same terms as perl]
1 artistic-1.0-perl redistribute it and or modify it under the same terms as perl(?: itself)?
[in no event will the authors be held liable]
1 zlib this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
[zlib]
2 zlib-acknowledgement zlib libpng license with acknowledgement
3 zlib (?:the )?zlib(?: libpng)? licen[sc]e
[boost software]
1 bsl-1.0 distributed under the boost software license version 1 0
2 bsl-1.0 boost software license(?: <v>1 0)?
[boost org]
2 bsl-1.0 boost org license 1 0 txt
[unencumbered]
1 unlicense this is free and unencumbered software released into the public domain
[unlicense]
1 unlicense <under>unlicense
2 unlicense unlicense org
3 unlicense the unlicense
[do what the fuck]
1 wtfpl do what the fuck you want to public license
[wtfpl]
3 wtfpl wtfpl(?: license)?
[public domain]
1 public-domain (?:has been |is |are |was )?(?:hereby )?(?:released|placed|dedicated|donated) (?:in|into|to) the public domain
2 cc0-1.0 cc0 1 0 universal public domain dedication
2 pddl-1.0 (?:odc )?public domain dedication and license(?: pddl)?
3 public-domain public domain dedication
3 public-domain-mark public domain mark(?: 1 0)?
4 public-domain in the public domain
[extent possible under law]
1 cc0-1.0 to the extent possible under law .{1,120} has waived all copyright and related or neighboring rights
[cc0]
1 cc0-1.0 <under>(?:creative commons )?cc0
2 cc0-1.0 cc0 1 0(?: universal)?
3 cc0 (?:creative commons )?cc0(?: licen[sc]e)?
[open font]
1 ofl-1.1 this font software is licensed under the sil open font license <v>1 1
2 ofl-1.0 (?:sil )?open font license <v>1 0
2 ofl-1.1 (?:sil )?open font license <v>1 1
3 ofl (?:sil )?open font licen[sc]e
[python software foundation]
2 psf-2.0 python software foundation license <v>2(?: 0)?
3 psf python software foundation licen[sc]e
[php licen]
1 php-3.01 this source file is subject to version 3 01 of the php license
2 php-3.0 php license <v>3 0
2 php-3.01 php license <v>3 01
3 php (?:the )?php licen[sc]e
[ruby licen]
3 ruby (?:the )?ruby licen[sc]e
[openssl]
1 openssl this product includes software developed by the openssl project for use in the openssl toolkit
3 openssl (?:the )?openssl licen[sc]e
[openldap]
3 openldap (?:the )?openldap public licen[sc]e
[w3c]
2 w3c w3c software (?:notice and|and document notice and) license
3 w3c w3c (?:software |document )?licen[sc]e
[unicode]
2 unicode unicode license agreement data files and software
3 unicode unicode (?:terms of use|licen[sc]e)
[postgresql licen]
3 postgresql (?:the )?postgresql licen[sc]e
[academic free]
2 afl-2.1 academic free license <v>2 1
2 afl-3.0 academic free license <v>3 0
3 afl academic free licen[sc]e
[open software licen]
2 osl-3.0 open software license <v>3 0
3 osl open software licen[sc]e
[open database]
1 odbl <under>open (?:data commons open )?database license
2 odbl-1.0 open database license <v>1 0
3 odbl (?:open data commons )?open database licen[sc]e
[odbl]
2 odbl-1.0 odbl(?: <v>1 0)
3 odbl <under>odbl
[open data commons]
2 odc-by-1.0 open data commons attribution license(?: <v>1 0)?
2 pddl-1.0 open data commons public domain dedication and licen[sc]e
[open government]
1 ogl contains public sector information licensed under the open government licence
2 ogl-1.0 open government licen[sc]e <v>1 0
2 ogl-2.0 open government licen[sc]e <v>2 0
2 ogl-3.0 open government licen[sc]e <v>3 0
3 ogl open government licen[sc]e
[server side public]
2 sspl-1.0 server side public license <v>1(?: 0)?
3 sspl server side public licen[sc]e
[business source]
1 busl <under>business source license
2 busl-1.1 business source license <v>1 1
3 busl business source licen[sc]e
[elastic licen]
2 elastic-2.0 elastic license <v>2(?: 0)?
3 elastic elastic licen[sc]e
[commons clause]
3 commons-clause commons clause(?: license condition)?
[openrail]
2 openrail-m (?:creativeml |bigscience |bigcode )?openrail m(?: licen[sc]e)?
3 openrail openrail(?: licen[sc]e)?
[responsible ai]
3 openrail responsible ai licen[sc]es?
[community licen]
2 llama-community llama (?:[0-9] )*community license(?: agreement)?
4 community-license community license agreement
[creative commons]
1 cc this work is licensed under a creative commons
1 cc <under>creative commons
2 cc0-1.0 creative commons (?:zero|cc0)(?: <v>1 0)?(?: universal)?
3 cc creative commons (?:public )?licen[sc]es?
4 cc creative commons
[creativecommons org]
2 cc0-1.0 creativecommons org publicdomain zero 1 0
2 public-domain-mark creativecommons org publicdomain mark 1 0
3 cc creativecommons org licenses
[all rights reserved]
2 all-rights-reserved copyright .{1,120} all rights reserved
3 all-rights-reserved all rights reserved
[proprietary]
1 proprietary this (?:software|document|material|work) is (?:the )?(?:confidential and )?proprietary (?:information|property)
2 proprietary proprietary and confidential
2 proprietary <under>proprietary licen[sc]e
3 proprietary proprietary licen[sc]e
[unauthorized]
1 proprietary unauthorized (?:copying|use|reproduction|distribution) (?:of this (?:file|document|software|material) )?.{0,60}is (?:strictly )?prohibited
[may not be reproduced]
1 all-rights-reserved (?:no part of this|this) (?:publication|book|document|work|material) may not be reproduced
[be reproduced]
1 all-rights-reserved no part of this (?:publication|book|document|work|material) may be reproduced
[end user licen]
3 proprietary end user licen[sc]e agreement
[non commercial]
2 non-commercial for non commercial (?:use|purposes) only
2 non-commercial <under>non commercial licen[sc]e
[noncommercial]
2 non-commercial for noncommercial (?:use|purposes) only
2 polyform-noncommercial polyform noncommercial license(?: 1 0 0)?
[royalty free]
3 royalty-free royalty free licen[sc]e
[dual licensed]
3 dual-license dual licensed under
[licensed under]
4 other-license licensed under
[spdx license]
2 spdx spdx license identifier [a-z][a-z0-9]*(?: [a-z0-9]+){0,3}
"""

# The conditions of Creative Commons licenses: how they are abbreviated and spelled out.
CONDITIONS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
}
VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def creative_commons() -> dict[str, list[tuple[int, str, str]]]:
    """Rules for every set of conditions, with and without a version, by short name, long name and address."""
    rules: dict[str, list[tuple[int, str, str]]] = {"cc by": [], "creative commons": [], "creativecommons org": []}
    for label, (short, long) in CONDITIONS.items():
        rules["cc by"] += [(1, label, f"<under>cc {short}"), (3, label, f"cc {short}")]
        rules["creative commons"].append((3, label, f"creative commons {long}"))
        for version in VERSIONS:
            number, full = version.replace(".", " "), f"{label}-{version}"
            rules["cc by"] += [(1, full, f"<under>cc {short} {number}"), (2, full, f"cc {short} {number}")]
            rules["creative commons"].append((2, full, f"creative commons {long} {number}"))
            rules["creativecommons org"].append((2, full, f"creativecommons org licenses {short} {number}"))
    return rules


def all_rules() -> list[dict]:
    """Keywords with their rules: level, label, pattern and whether the rule is one of ``PHRASES``."""
    groups: dict[str, list[tuple[int, str, str]]] = creative_commons()
    keyword = ""
    for line in RULES.strip().splitlines():
        if line.startswith("["):
            keyword = line.strip("[]")
        else:
            level, label, pattern = line.split(" ", 2)
            groups.setdefault(keyword, []).append((int(level), label, pattern))
    found = []
    for keyword, rules in groups.items():
        written = []
        for level, label, pattern in rules:
            for short, full in SHORTHAND.items():
                pattern = pattern.replace(short, full)
            re.compile(pattern)
            written.append({"level": level, "label": label, "pattern": f" (?:{pattern})(?= )", "base": False})
        found.append({"keyword": keyword, "rules": written})
    for phrase, label in PHRASES.items():
        found.append({"keyword": phrase, "rules": [{"level": 4, "label": label, "pattern": f" {phrase}(?= )", "base": True}]})
    return found

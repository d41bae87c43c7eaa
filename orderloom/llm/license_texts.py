"""Templates for common licences and their notices, as (label, template) pairs."""

# Short phrases that name a licence.
LICENSE_PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_LICENSE = '<<var;name="spelling";match="license|licence">>'
_HOLDER = '<<var;name="holder";match=".{1,40}">>'
_COPYRIGHT = f"<<beginOptional>> Copyright {_HOLDER} <<endOptional>>"
_CC_VERSION = '<<var;name="version";match="1 0|2 0|2 5|3 0|4 0">>'
_PUBLISHED_BY_FSF = (
    "<<beginOptional>> as published by the Free Software Foundation <<endOptional>>"
)
_GNU_TERMS = f"General Public {_LICENSE} {_PUBLISHED_BY_FSF} <<beginOptional>> either <<endOptional>>"
_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<beginOptional>> 1. <<endOptional>> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer.
    <<beginOptional>> 2. <<endOptional>> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# Licence grants and notices.
LICENSE_NOTICES = (
    (
        "mit",
        f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a
        copy of <<var;name="work";original="this software and its documentation";match=".+">>
        to deal in the <<var;name="noun";match="software|materials">> without restriction,
        <<beginOptional>> including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies <<endOptional>>""",
    ),
    (
        "isc",
        f"""{_COPYRIGHT} Permission to use, copy, modify, and <<beginOptional>> /or <<endOptional>>
        distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} <<beginOptional>> 3. <<endOptional>> Neither the name of {_HOLDER} nor
        the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",
    ),
    (
        "apache-2",
        f"""{_COPYRIGHT} Licensed under the Apache {_LICENSE}, Version 2.0 <<beginOptional>> (the
        "License"); you may not use this file except in compliance with the License.
        <<endOptional>>""",
    ),
    ("gpl-2", f'GNU {_GNU_TERMS} <<var;name="version";match="version 2|v2|v 2">>'),
    ("gpl-3", f'GNU {_GNU_TERMS} <<var;name="version";match="version 3|v3|v 3">>'),
    (
        "lgpl-2.1",
        f'GNU Lesser {_GNU_TERMS} <<var;name="version";match="version 2 1|v2 1|v 2 1">>',
    ),
    (
        "lgpl-3",
        f'GNU Lesser {_GNU_TERMS} <<var;name="version";match="version 3|v3|v 3">>',
    ),
    (
        "agpl-3",
        f'GNU Affero {_GNU_TERMS} <<var;name="version";match="version 3|v3|v 3">>',
    ),
    (
        "mpl-2",
        f'Mozilla Public {_LICENSE} <<var;name="version";match="version 2|v2|v 2|2">>.0',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 <<beginOptional>> Universal <<endOptional>>"),
    ("cc-by", f"CC BY {_CC_VERSION}"),
    ("cc-by", f"Creative Commons Attribution {_CC_VERSION}"),
    ("cc-by-sa", f"CC BY-SA {_CC_VERSION}"),
    (
        "cc-by-sa",
        'Creative Commons Attribution <<var;name="sa";match="ShareAlike|Share Alike">>',
    ),
    (
        "cc-by-nc",
        'Creative Commons Attribution <<var;name="nc";match="NonCommercial|Non-Commercial">>',
    ),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)

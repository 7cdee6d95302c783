"""Passages by which whole licence texts are known, and the usual notices that name a licence.

Each passage stands in one licence's text only.
"""

PASSAGES = {
    "AGPL-3.0": [
        """Notwithstanding any other provision of this License, if you modify the Program, your modified
        version must prominently offer all users interacting with it remotely through a computer network (if
        your version supports such interaction) an opportunity to receive the Corresponding Source of your
        version by providing access to the Corresponding Source from a network server at no charge, through
        some standard or customary means of facilitating copying of software.""",
    ],
    "Apache-2.0": [
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. License shall mean the terms and conditions for
        use, reproduction, and distribution as defined by Sections 1 through 9 of this document. Licensor
        shall mean the copyright owner or entity authorized by the copyright owner that is granting""",
        """The contents of the NOTICE file are for informational purposes only and do not modify the License.
        You may add Your own attribution notices within Derivative Works that You distribute, alongside or as
        an addendum to the NOTICE text from the Work, provided that such additional attribution notices cannot
        be construed as modifying the License. You may add Your own""",
    ],
    "Artistic-1.0": [
        """The Artistic License Preamble The intent of this document is to state the conditions under which a
        Package may be copied, such that the Copyright Holder maintains some semblance of artistic control
        over the development of the package, while giving the users of the package the right to use and
        distribute the Package in a more-or-less customary fashion""",
        """You may embed this Package's interpreter within an executable of yours (by linking); this shall be
        construed as a mere form of aggregation, provided that the complete Standard Version of the
        interpreter is so embedded. 6. The scripts and library files supplied as input to or produced as
        output from the programs of this Package do not automatically fall""",
    ],
    "BSL-1.0": [
        """The copyright notices in the Software and this entire statement, including the above license grant,
        this restriction and the following disclaimer, must be included in all copies of the Software, in
        whole or in part, and all derivative works of the Software, unless such copies or derivative works are
        solely in the form of machine-executable object code generated by""",
    ],
    "CC0-1.0": [
        """Certain owners wish to permanently relinquish those rights to a Work for the purpose of
        contributing to a commons of creative, cultural and scientific works (Commons) that the public can
        reliably and without fear of later claims of infringement build upon, modify, incorporate in other
        works, reuse and redistribute as freely as possible in any form whatsoever and for any""",
        """Public License Fallback. Should any part of the Waiver for any reason be judged legally invalid or
        ineffective under applicable law, then the Waiver shall be preserved to the maximum extent permitted
        taking into account Affirmer's express Statement of Purpose. In addition, to the extent the Waiver is
        so judged Affirmer hereby grants to each affected person a royalty""",
    ],
    "GFDL-1.2": [
        """GNU Free Documentation License Version 1.2, November 2002 Copyright (C) 2000,2001,2002 Free
        Software Foundation, Inc. 51 Franklin""",
    ],
    "GFDL-1.3": [
        """The publisher means any person or entity that distributes copies of the Document to the public. A
        section Entitled XYZ""",
    ],
    "GPL-1.0": [
        """For an executable file, complete source code means all the source code for all modules it contains;
        but, as a special exception, it need not include source code for modules which are standard libraries
        that accompany the operating system on which the executable file runs, or for standard header files or
        definitions files that accompany that operating system. 4. You""",
        """You may not copy, modify, sublicense, distribute or transfer the Program except as expressly
        provided under this General Public License. Any attempt otherwise to copy, modify, sublicense,
        distribute or transfer the Program is void, and will automatically terminate your rights to use the
        Program under""",
    ],
    "GPL-2.0": [
        """The act of running the Program is not restricted, and the output from the Program is covered only
        if its contents constitute a work based on the Program (independent of having been made by running the
        Program). Whether that is true depends on what the""",
    ],
    "GPL-3.0": [
        """For the developers' and authors' protection, the GPL clearly explains that there is no warranty for
        this free software. For both users' and authors' sake, the GPL requires that modified versions be
        marked as changed, so that their problems will not be attributed erroneously to authors of previous
        versions. Some devices are designed to deny users access to install or""",
        """Notwithstanding any other provision of this License, you have permission to link or combine any
        covered work with a work licensed under version 3 of the GNU Affero General Public License into a
        single combined work, and to convey the resulting work. The terms of this License will continue to
        apply to the part which is the covered work, but""",
    ],
    "LGPL-2.0": [
        """The reason we have a separate public license for some libraries is that they blur the distinction
        we usually make between modifying or adding to a program and simply using it. Linking a program with a
        library, without changing the library, is in some sense simply using the library, and is analogous to
        running a utility program or application program""",
    ],
    "LGPL-2.1": [
        """Finally, software patents pose a constant threat to the existence of any free program. We wish to
        make sure that a company cannot effectively restrict the users of a free program by obtaining a
        restrictive license from a patent holder. Therefore, we insist that any patent license obtained for a
        version of the library must be consistent with the full""",
        """A suitable mechanism is one that (1) uses at run time a copy of the library already present on the
        user's computer system, rather than copying library functions into the executable, and (2) will
        operate properly with a modified version of the library, if the user installs one, as long as the
        modified version is interface-compatible with the""",
    ],
    "LGPL-3.0": [
        """The Library refers to a covered work governed by this License, other than an Application or a
        Combined Work as defined below. An Application is any work that makes use of an interface provided by
        the Library, but which is not otherwise based on the Library. Defining a subclass of a class defined
        by the Library is deemed a mode""",
        """If you use option 4d0, the Installation Information must accompany the Minimal Corresponding Source
        and Corresponding Application Code. If you use option 4d1, you must provide the Installation
        Information in the manner specified by section 6 of the GNU GPL for conveying Corresponding Source.)
        5. Combined Libraries. You may place library facilities that are a work based on the Library""",
    ],
    "MPL-1.1": [
        """Modifications means any addition to or deletion from the substance or structure of either the
        Original Code or any previous Modifications. When Covered Code is released as a series of files, a
        Modification is: A. Any addition to or deletion from the contents of a file containing Original Code
        or previous Modifications. B. Any new file that contains any part""",
        """If within 60 days of notice, a reasonable royalty and payment arrangement are not mutually agreed
        upon in writing by the parties or the litigation claim is not withdrawn, the rights granted by
        Participant to You under Sections 2.1 and/or 2.2 automatically terminate at the expiration of the 60
        day notice period specified above. (b) any software""",
    ],
    "MPL-2.0": [
        """Fair Use This License is not intended to limit any rights You have under applicable copyright
        doctrines of fair use, fair dealing, or other equivalents. 2.7. Conditions Sections 3.1, 3.2, 3.3, and
        3.4 are conditions of the licenses granted in Section 2.1. 3. Responsibilities -------------------
        3.1. Distribution of Source Form All distribution of Covered""",
        """If You initiate litigation against any entity by asserting a patent infringement claim (excluding
        declaratory judgment actions, counter-claims, and cross-claims) alleging that a Contributor Version
        directly or indirectly infringes any patent, then the rights granted to You by any and all
        Contributors for the Covered Software under Section 2.1 of this License shall terminate. 5.3. In""",
    ],
    "OFL-1.1": [
        """SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007 PREAMBLE The goals of the Open Font License
        (OFL) are to stimulate worldwide development of collaborative font projects, to support the font
        creation efforts of academic and linguistic communities, and to provide a free and open framework in
        which fonts may be shared and improved in partnership with others. The""",
        """These can be included either as stand-alone text files, human-readable headers or in the
        appropriate machine-readable metadata fields within text or binary files as long as those fields can
        be easily viewed by the user. 3) No Modified Version of the Font Software may use the Reserved Font
        Name(s) unless explicit written permission is granted by""",
    ],
    "Unicode-3.0": [
        """UNICODE LICENSE V3 COPYRIGHT AND PERMISSION NOTICE Copyright © 1991-2024 Unicode, Inc. NOTICE TO
        USER: Carefully read the following legal agreement. BY DOWNLOADING, INSTALLING, COPYING OR OTHERWISE
        USING DATA FILES, AND/OR SOFTWARE, YOU UNEQUIVOCALLY ACCEPT, AND AGREE TO BE BOUND BY, ALL OF THE
        TERMS AND CONDITIONS OF THIS AGREEMENT. IF YOU DO NOT AGREE, DO NOT DOWNLOAD, INSTALL""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions
        that recognize copyright laws, the author or authors of this software dedicate""",
    ],
    "WTFPL": [
        """DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE Version 2, December 2004 Copyleft (ↄ) meh.
        <meh@schizofreni.co> | http://meh.schizofreni.co Everyone is permitted to copy and distribute verbatim
        or modified copies of this license document, and changing it is allowed as long as the name is
        changed. DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE TERMS""",
    ],
    "Zlib": [
        """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions: 1.
        The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the""",
    ],
}

_GRANTS = ["licensed under", "released under", "distributed under", "available under", "under the terms of"]
_NAMES = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "Zlib": ["the zlib License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"], "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"], "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1"],
}
_GNU = {"GPL": ("General Public License", ["2", "3"]), "LGPL": ("Lesser General Public License", ["2.1", "3"]),
        "AGPL": ("Affero General Public License", ["3"])}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def usual_notices() -> dict[str, list[str]]:
    """Per licence, every way to grant it with every way to name it."""
    names = dict(_NAMES)
    for short, (name, versions) in _GNU.items():
        for v in versions:
            names[f"{short}-{v if '.' in v else v + '.0'}"] = [f"the GNU {name}, version {v}", f"the GNU {name} v{v}",
                                                              f"version {v} of the GNU {name}"]
    for short, name in _CREATIVE_COMMONS.items():
        for v, where in ("3.0", "Unported"), ("4.0", "International"):
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"a Creative Commons {name} {v} {where} License"]
    return {license: [f"{grant} {name}" for name in own for grant in _GRANTS] for license, own in names.items()}

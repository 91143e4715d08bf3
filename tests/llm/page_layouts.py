"""Pages in layouts that the training pages don't have, each with its article. All are made up for the tests."""

P1 = "The river rose by two metres overnight, and the old bridge was closed to all traffic until engineers could inspect it."
P2 = "Residents on the eastern bank walked to the railway crossing instead, which added half an hour to most journeys."
P3 = "The council expects to reopen one lane by Friday if the water keeps falling at its present rate."
TITLE = "Bridge closed after flood"
ARTICLE = f"<h1>{TITLE}</h1><p>{P1}</p><p>{P2}</p><p>{P3}</p>"
TEXT = "\n\n".join([TITLE, P1, P2, P3])
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></nav>'
FOOT = "<footer><p>Copyright 2024 River Times</p></footer>"

LAYOUTS = {
    "form in the article": (f'<body>{NAV}<article><h1>{TITLE}</h1><p>{P1}</p><form action="/mail"><p>Enter your email</p><input name="m">'
                            f'<button>Send</button></form><p>{P2}</p><p>{P3}</p></article>{FOOT}</body>', TEXT),
    "list of comments": (f'<body>{NAV}<main>{ARTICLE}</main><ol class="commentlist"><li><cite>Ann</cite><p>Thanks for the report.</p></li>'
                         f"<li><cite>Bob</cite><p>I walked there today.</p></li><li><cite>Cy</cite><p>Fix it soon.</p></li></ol>{FOOT}</body>", TEXT),
    "article in a div called text": (f'<body>{NAV}<div class="text">{ARTICLE}</div>{FOOT}</body>', TEXT),
    "article in a div without a name": (f"<body>{NAV}<div>{ARTICLE}</div>{FOOT}</body>", TEXT),
    "article right in the body": (f"<body>{NAV}{ARTICLE}{FOOT}</body>", TEXT),
    "page inside one form": (f'<body><form id="aspnetForm" action="/p"><input type="hidden" name="state"><div id="top">{NAV}</div>'
                             f'<div id="ctl00_Body">{ARTICLE}</div>{FOOT}</form></body>', TEXT),
    "data-content on a block": (f'<body>{NAV}<article data-content="Hello"><h1>{TITLE}</h1><p data-content="0">{P1}</p><p>{P2}</p>'
                                f"<p>{P3}</p></article>{FOOT}</body>", TEXT),
    "table layout": (f'<body><table width="100%"><tr><td><a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a></td></tr>'
                     f'<tr><td><h1>{TITLE}</h1><p>{P1}</p><p>{P2}</p><p>{P3}</p></td></tr></table></body>', TEXT),
    "script with angle signs": (f'<body>{NAV}<article><h1>{TITLE}</h1><script>for(i=0;i<n;i++){{x="a>b";y="</p>"}}</script><p>{P1}</p>'
                                f"<p>{P2}</p><p>{P3}</p></article>{FOOT}</body>", TEXT),
    "sidebar of teasers": (f'<body>{NAV}<div class="row"><div class="col-8">{ARTICLE}</div><div class="col-4"><h3>Most read</h3><ul>'
                           '<li><a href="/1">Ferry fares to rise</a></li><li><a href="/2">School wins prize</a></li>'
                           f'<li><a href="/3">New park opens</a></li></ul></div></div>{FOOT}</body>', TEXT),
    "share buttons and tags": (f'<body><header><a href="/">River Times</a></header><article class="single">{ARTICLE}<div class="share-bar">'
                               '<a href="/f">Share</a> <a href="/t">Post</a></div><ul class="tags"><li><a href="/flood">flood</a></li>'
                               f'<li><a href="/bridge">bridge</a></li></ul></article>{FOOT}</body>', TEXT),
    "cookie bar and advert": (f'<body><div id="cookie-consent" role="dialog"><p>We use cookies to improve this site.</p><button>OK</button></div>'
                              f'{NAV}<div id="story"><h1>{TITLE}</h1><p>{P1}</p><div class="advert-slot">Advertisement: buy boots today</div>'
                              f"<p>{P2}</p><p>{P3}</p></div>{FOOT}</body>", TEXT),
}

"""Labelled web pages, made up to train the page model: ``data-main`` marks content, ``data-rest`` what is not."""

PAGES = (
    """<html><body><nav data-rest><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li>
    <li><a href=/u>U.S.</a></li><li><a href=/o>Opinion</a></li><li><a href=/a>About us.</a></li><li><a href=/w>Weather and tides</a></li><li><a href=/j>Jobs.</a></li></ul></nav>
    <article data-main><h1>Rain returns to the valley</h1><p>Farmers in the valley welcomed the first heavy rain since the early spring of last year.</p>
    <p>More is due.</p><p>The river rose by a metre overnight, and two bridges were closed until the morning.</p></article>
    <footer data-rest>&copy; Valley Post. All rights reserved.</footer></body></html>""",
    """<html><body><div class="site-header" data-rest><a href=/>The Daily</a></div><div class="ad" data-rest>Buy two pairs of shoes and pay for one.</div>
    <div class="post-content" data-main><h2>A short history of salt</h2><p>Salt was once worth so much that it served as pay for soldiers on the march.</p>
    <ul><li>It keeps meat from spoiling.</li><li>It was taxed.</li></ul><p>Today it is cheap</p></div>
    <div class="sidebar" data-rest><h3>Most read</h3><ul><li><a href=1>Ten tips for better sleep</a></li><li><a href=3>Who won?</a></li><li><a href=4>The cost of bread.</a></li><li><a href=5>Maps</a></li><li><a href=2>Why cats purr</a></li></ul></div>
    <div id="comments" data-rest><h3>Comments</h3><p>I never knew that soldiers were paid in salt, what a lovely piece of history this is!</p></div></body></html>""",
    """<html><body><header data-rest><h1>City Gazette</h1><p>News since the year of the great fire.</p></header><div class="cookie-notice" data-rest><p>We use cookies to
    make this site work and to measure how it is used by our readers.</p></div><main data-main><section><h1>New tram line opens</h1><p>The first tram left the depot at five.</p>
    <blockquote>We waited ten years for this day, said the mayor.</blockquote><table><tr><th>Stop</th><td>Minutes</td></tr></table></section></main>
    <aside data-rest><p>Subscribe to our newsletter and get the news each morning before breakfast.</p></aside>
    <form data-rest><p>Your name</p><p>Send us your message and we will answer within a day.</p></form></body></html>""",
    """<html><body><div id="menu" data-rest><ul><li><a href=a>Soups</a><li><a href=b>Cakes</a></ul></div><div id="wrapper"><div class="entry" data-main><h1>Plum cake</h1>
    <p>Stone the plums, cut them in half and lay them on the dough with the cut side up.<p>Bake for forty minutes.<p>Serve.</div>
    <div class="related" data-rest><h4>You may also like</h4><p><a href=c>Apple pie with a crust of oats</a></p></div></div>
    <div class="footer" data-rest><p>Recipes may be copied for use at home.</p></div></body></html>""",
    """<html><body><article data-main><h1>Notes on bees</h1><div><p>A hive holds up to sixty thousand bees in the summer.</p><div class="ad" data-rest><p>Honey at half price this week only, while stocks last.</p></div>
    <p>In winter they keep warm by shivering.</p></div><section class="comments" data-rest><p>My grandfather kept bees, and he would have liked these notes very much.</p><p>Great!</p></section></article></body></html>""",
    """<html><body><div class="topbar" data-rest><p><a href=l>Log in</a></p></div><div class="content" data-main><p>The library will be closed on Monday for repairs to the roof.</p>
    <p>Books may be returned at the town hall.</p></div><nav class="breadcrumb" data-rest><a href=/>Home</a> / <a href=/l>Library</a></nav></body></html>""",
    """<html><body><nav data-rest><ul><li>Start.</li><li>Shop.</li><li>Help.</li><li>Contact.</li><li>Terms of use.</li></ul></nav><div><div data-main class="main"><h1>Walking the coast</h1>
    <ol><li>Take the early bus.</li><li>Follow the white stones.</li><li>Rest at <a href=inn>the old inn</a>.</li><li>Turn back before dusk.</li></ol></div></div>
    <footer data-rest><ul><li><a href=p>Privacy.</a></li><li><a href=i>Imprint</a></li><li><a href=c>Contact.</a></li></ul><p>Made on the coast, with love and a strong wind.</p></footer></body></html>""",
)

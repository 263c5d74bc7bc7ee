"""Hand-labelled synthetic pages in common layouts, used to train the default decision tree.

Each block of main text is prefixed with ``MAIN_TEXT_MARKER``.
"""

MAIN_TEXT_MARKER = "¶"

PAGES = (
    # News article with semantic HTML elements.
    """<header><a href=/>The Valley Courier</a><p>Independent local news since 1921</header>
    <nav><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></nav>
    <div class=cookie-notice>We use cookies to measure how this site is read and to show adverts
    that suit you. By going on you agree to that, and you can change your mind at any time.</div>
    <article><h1>¶Old bridge to reopen in spring</h1>
    <p>¶The stone bridge over the river will carry traffic again from April, the council said on
    Monday, two years after a flood washed out one of its five piers.
    <p>¶It was a close thing.
    <div class=ad>Sleep better tonight: mattresses at half price, delivered to your door</div>
    <h2>¶Costs</h2>
    <p>¶According to <a href=/r>the engineers' report</a>, the repair cost twice the estimate.
    <blockquote>¶Worth every penny.</blockquote><p>¶Buses return in May.
    <p><a href=/m>Read more: ferry timetable cut again</a></article>
    <aside><h3>Most read</h3><li><a href=/1>School wins chess cup</a>
    <li><a href=/2>Market moves to Fridays</a></aside>
    <section id=comments><h3>Three comments</h3><article><p>About time too. I have driven the long
    way round every morning for two years, and nobody ever told us why it was taking so long.
    </article><article><p>Great news!</article><article><p>Will there be a cycle lane?</article>
    </section><footer>Copyright The Valley Courier. All rights reserved.</footer>""",
    # Recipe with short lines, surrounded by divs with no class or id.
    """<div>Free delivery on all baking tins until the end of the month, while stocks last</div>
    <div><a href=/>Home</a> / <a href=/b>Bread</a></div>
    <main><h1>¶Flatbread</h1><p>¶Quick and soft.<h2>¶Ingredients</h2>
    <ul><li>¶Flour<li>¶Yoghurt<li>¶A pinch of salt<li>¶Oil</ul><h2>¶Method</h2>
    <ol><li>¶Mix everything and knead it for five minutes.<li>¶Rest.<li>¶Fry in a dry pan.</ol>
    <p>¶Serve with <a href=/h>hummus</a> or soup.
    <div><a href=/p>Print</a> <a href=/e>Send to a friend</a></div>
    <form><p>Rate this recipe and tell other cooks what you changed</form></main>
    <div><h4>About us</h4><p>We are two sisters who test every recipe three times in a very small
    kitchen before it appears here, and we have been doing so for more than ten years.</div>
    <div>Made with love</div>""",
    # Blog whose sections are identified only by class or id attributes.
    """<div id=masthead><h1>Notes from the shed</h1><p>Woodwork, slowly</div>
    <ul class=menu><li><a href=/>Home</a><li>Archive<li><a href=/c>Contact</a></ul>
    <div class=post><h2>¶Sharpening a plane iron</h2>
    <p>¶A blunt iron tears the grain instead of slicing it, and no amount of force makes up for
    that. I sharpen mine whenever the shavings stop coming off in one piece.
    <p>¶Start with the <a href=/s>coarse stone</a>, then change.<pre>¶25 degrees</pre>
    <p>¶That is all.<p>Tags: <a href=/t>tools</a> <a href=/u>planes</a> <a href=/v>stones</a>
    <div class=share>Share this post with your friends</div>
    <div><a href=/o>Older post</a> | <a href=/n>Newer post</a></div>
    <div class=comment>I tried this on my grandfather's plane last weekend, and for the first time
    in my life I got a shaving that I could read a newspaper through. Thank you so much.</div></div>
    <div class=sidebar><h3>Who writes this</h3><p>A retired teacher with too many chisels.</div>
    <p>Powered by a static site generator<p>Page built in 0.2 seconds""",
    # Legacy table layout with no semantic markup.
    """<table><tr><td><a href=/>Start</a><br><a href=/h>History</a><br><a href=/g>Gallery</a><br>
    Members<br><a href=/l>Links</a><td><h2>¶How the railway came to the town</h2>
    <p>¶The first train arrived in the autumn of 1867, forty minutes late and pulled by a borrowed
    engine. Half of the town had waited on the platform since dawn to see it come in.
    <p>¶Nobody complained.
    <p>¶Within ten years the line carried more slate than the canal ever had, and the
    <a href=/q>quarry</a> had doubled its workforce to keep the wagons full.
    <h3>¶Decline</h3>
    <p>¶Lorries took the trade after the war, and the last passenger service ran in 1962 with
    eleven people and a brass band on board.<p>¶The station is now a tea room.
    <tr><td><a href=#top>Back to top</a><tr><td>You are visitor number 10422
    <tr><td>Last changed in March<tr><td><a href=/m>Write to the webmaster</a></table>""",
    # Divs with no class or id, and teasers after the article.
    """<div><a href=/i>Sign in</a></div><div>Tuesday edition</div>
    <div><a href=/a>World</a> <a href=/b>Science</a> <a href=/c>Culture</a></div>
    <div><h1>¶Bees can count to four</h1>
    <div>¶Honeybees trained to fly past a set number of landmarks kept to that number when the
    landmarks were moved, changed in shape or painted another colour.</div>
    <div>¶Beyond four they did no better than chance, the authors write.</div>
    <div>¶The finding adds to a growing list of things that can be done with fewer than a million
    nerve cells, from telling faces apart to using simple tools.</div></div>
    <div><a href=/f>Follow us</a></div><div><h3>More stories</h3>
    <div><a href=/1>Why the deepest lake on earth is slowly getting deeper every single year, and
    what that means for the seals</a> (video)</div><div>Sponsored</div>
    <div><a href=/2>Ten phones compared</a></div></div>
    <div><a href=/t>Terms</a> | <a href=/p>Privacy</a> | <a href=/j>Jobs</a></div>
    <div>Copyright 2020 Example Media Limited. All rights reserved.</div>""",
    # Documentation page wrapped entirely in a form element.
    """<form><div role=navigation><p>Contents<p><a href=/i>Install</a><p><a href=/u>Use</a></div>
    <div>Version 3.2</div><div role=main><h1>¶Backups</h1>
    <p>¶A backup copies every file that has changed since the last one, so the first run takes far
    longer than those that follow it.<table><tr><th>¶Option<th>¶Meaning
    <tr><td>¶keep<td>¶How many copies stay<tr><td>¶quiet<td>¶Print nothing</table>
    <p>¶See <a href=/r>restoring</a> for more.<p><a href=/e>Edit this page</a>
    <li><a href=/p>Previous</a><li><a href=/n>Next</a></div>
    <div>Was this page helpful? Your answer lets our writers know where the manual needs work.</div>
    <div class=footer>Built with care by the documentation team</div></form>""",
    # Plain letter with no boilerplate.
    """<p>¶Dear neighbours,<p>¶The water will be turned off on Thursday between nine and noon while
    the main valve in the cellar is replaced. Please fill a kettle beforehand.
    <p>¶If that is a problem for you, ring the bell of the ground floor flat.<p>¶Many thanks""",
    # Encyclopedia entry with high link density, directly after the navigation menu.
    """<nav><a href=/>Main page</a><br><a href=/r>Random entry</a></nav>
    <article><h1>¶Basalt</h1><p>¶A dark <a href=/v>volcanic rock</a>.
    <p>¶It is rich in <a href=/i>iron oxides</a> and <a href=/m>magnesium silicates</a>.
    <h2>¶Places</h2><p>¶<a href=/g>The Giant's Causeway</a> in <a href=/n>Northern Ireland</a>
    <p>¶Most of the <a href=/o>ocean floor</a><p>¶<a href=/l>The lunar seas</a>, too
    <h2>¶Uses</h2><p>¶Paving.</article><footer><a href=/l>Licence</a></footer>""",
    # Poem with no boilerplate.
    """<article><h1>¶Frost</h1><p>¶White<p>¶on the gate,<p>¶on the one leaf left.<p>¶Morning
    </article>""",
    # Short notice between two navigation bars.
    """<div><a href=/>Library</a> <a href=/e>Events</a></div><main><p>¶Closed on Friday.</main>
    <div><a href=/c>Contact</a> <a href=/h>Opening hours</a></div>""",
    # Diary entry with no title.
    """<main><p>¶Rain all day, so I finally sorted the seed packets by the month of sowing.
    <p>¶Found <a href=/b>last year's runner beans</a>.<p>¶Bed early.</main>""",
    # Essay with no container elements or boilerplate.
    """<h1>¶On walking</h1><p>¶Nobody ever solved a problem by staring at it for a sixth hour, but
    a great many have been solved on the way to the post box, by people who had given up.
    <p>¶So go for a walk, and take no notebook with you.""",
    # Review where the markup identifies everything except the main content.
    """<header><h1>Second-hand bicycles</h1><p>Honest reviews of old machines, written by people
    who ride them to work every day</header>
    <div class=notice>The shop is closed for stocktaking this week, and orders will be sent late.
    </div><h2>¶A tourer from 1984</h2>
    <p>¶The frame is heavier than it looks, yet with full bags it rides more calmly than anything
    that I have owned since. Parts are still <a href=/p>easy to find</a>.<p>¶The brakes squeal.
    <p>¶Buy one if the seat post still moves, and walk away at once if it does not.
    <div id=replies><h3>Replies</h3><p>Anna wrote<p>I rode one of these across Portugal and had
    nothing worse than two punctures and a sunburnt neck.<p>Ben wrote<p>Mine cracked at the bottom
    bracket after a year, so do look there before you pay.</div>
    <aside>Our workshop course starts again in September, and there are four places left.</aside>
    <footer>All opinions are those of the authors, and we accept no liability for them.</footer>""",
    # List of links with no main content.
    """<h1>Site map</h1><p>Choose a section<ul><li><a href=/a>Annual reports</a> (12)
    <li><a href=/b>Board meetings</a> (48)<li><a href=/c>Press releases</a> (7)</ul>
    <h2>Elsewhere</h2><p><a href=/d>Our partners</a><p>Page 1 of 3<p><a href=/2>Next page</a>""",
)
